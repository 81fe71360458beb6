"""Mine message templates from free-text alert descriptions.

Hosts and numbers are masked by regex. Other variables are learned: a word becomes a wildcard if
several messages differ only in that word. This takes one hash per word and an aggregation, so no
pairwise comparison is needed, regardless of the number or length of the messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alertloom.functions import exprs
from alertloom.operators.lookups import lookup
from alertloom.sources.tables import Tables
from alertloom.sources.workspace import JobOutput, stage

HOST, NUMBER, WORD = "<host>", "<num>", "<*>"

# A word becomes a wildcard if at least this many distinct words occur in the same context.
MIN_VARIANTS = 3
# A wildcard needs at least this many context words, otherwise all short messages would merge.
MIN_CONTEXT = 2

# An IPv4 address, or a name like web-01, db-spare2 or web-01.east.example, with an optional port.
_HOST_PATTERN = (
    r"(?<![\w-])(?:\d{1,3}(?:\.\d{1,3}){3}"
    r"|(?=[\w-]*\d)[A-Za-z]\w*+(?:-\w++)++(?:\.[A-Za-z][\w-]*+)*+)(?::\d+)?"
)
_NUMBER_PATTERN = r"\d++(?:[.,]\d++)*+"
_TOKEN_PATTERN = rf"(?s){HOST}|{NUMBER}|\p{{L}}+|."


def mask_description(description: Column, identifier: Column) -> Column:
    """Mask hosts and numbers in a description and collapse consecutive duplicate lines."""
    # Mask the episode's own identifier as a host even if it does not match the host pattern.
    escaped_identifier = F.regexp_replace(identifier, r"[^\p{L}\p{N}]", r"\\$0")
    identifier_pattern = F.format_string(
        r"(?<![\w-])%s(?![\w-]|\.\w|:\d)", escaped_identifier
    )
    text = F.when(
        (identifier != "")
        & ~identifier.rlike(rf"^{_HOST_PATTERN}\z")
        & description.contains(identifier),
        F.regexp_replace(description, identifier_pattern, F.lit(HOST)),
    ).otherwise(description)
    text = F.regexp_replace(
        F.regexp_replace(text, _HOST_PATTERN, HOST), _NUMBER_PATTERN, NUMBER
    )
    return F.regexp_replace(text, r"(?md)^(.*+)(?:\n\1$)++", "$1")


def learn_templates(messages: DataFrame) -> DataFrame:
    """Add a `template` to each distinct masked message (`shape`). `shape_id` must be unique."""
    message_hash = "aggregate(transform(tokens, (t, pos) -> xxhash64(pos, t)), 0L, (a, b) -> a ^ b)"
    is_word = r"t RLIKE r'^\p{L}'"
    tokenised = stage(
        messages.withColumn(
            "tokens", F.regexp_extract_all("shape", F.lit(_TOKEN_PATTERN), 0)
        ).selectExpr(
            "*",
            f"{message_hash} AS whole",
            f"size(filter(tokens, t -> {is_word})) AS words",
        )
    )
    # A word's context is the hash of the message with every occurrence of that word masked.
    context_hash = "whole ^ bit_xor(xxhash64(pos, t) ^ xxhash64(pos))"
    contexts = (
        tokenised.selectExpr(
            "shape_id", "whole", "words", "posexplode(tokens) AS (pos, t)"
        )
        .where(is_word)
        .groupBy("shape_id", "whole", "words", "t")
        .agg(*exprs(f"{context_hash} AS context", "count(*) AS uses"))
        .where(f"words - uses >= {MIN_CONTEXT}")
    )
    wildcard_contexts = (
        contexts.groupBy("context").count().where(f"count >= {MIN_VARIANTS}")
    )
    wildcard_words = (
        lookup(contexts, wildcard_contexts, "context")
        .groupBy("shape_id")
        .agg(F.expr("collect_set(t) AS slots"))
    )
    masked_tokens = f"transform(tokens, t -> IF(array_contains(slots, t), '{WORD}', t))"
    return tokenised.join(wildcard_words, "shape_id", "left").selectExpr(
        *messages.columns, f"array_join({masked_tokens}, '') AS template"
    )


def description_templates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label every episode with its description's template, or null if it has no description.

    Writes `templates`, with an episode count and an example for each. `template_id` is a hash of
    the template text, so it is stable across runs.
    """
    masked_alerts = stage(
        Tables(spark, data_dir)
        .alerts.withColumn(
            "shape",
            mask_description(F.expr("nullif(description, '')"), F.col("identifier")),
        )
        .selectExpr("alert_id", "description", "shape", "unhex(md5(shape)) AS shape_id")
    )
    messages = (
        masked_alerts.where("shape IS NOT NULL")
        .groupBy("shape_id", "shape")
        .agg(F.expr("count(*) AS episodes"), F.expr("min(description) AS example"))
    )
    template_lookup = stage(
        learn_templates(messages).withColumn("template_id", F.xxhash64("template"))
    )
    templates = template_lookup.groupBy("template_id", "template").agg(
        F.expr("sum(episodes) AS episodes"), F.expr("min(example) AS example")
    )
    JobOutput(spark, output_dir, "description_templates").save("templates", templates)
    return lookup(masked_alerts, template_lookup, "shape_id", "left").select(
        "alert_id", "template_id", "template"
    )
