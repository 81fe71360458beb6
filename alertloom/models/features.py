"""SQL expressions for the categorical features available when an incident is created."""

# Alert names usually give the monitored component followed by the symptom, in camel case or with
# separators: BasketDiskFilling, basket.disk_filling. Rules that share a part behave similarly.
_NAME_PARTS_PATTERN = r"r'(?s)^(\p{Lu}*[\p{Ll}\p{N}]*)[^\p{L}\p{N}]*(.*)'"

SUBJECT = f"regexp_extract(alertname, {_NAME_PARTS_PATTERN}, 1)"
SYMPTOM = f"regexp_extract(alertname, {_NAME_PARTS_PATTERN}, 2)"
RULE_KEY = "token || ' ' || alertname"
