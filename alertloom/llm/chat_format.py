"""Format conversations as token-limited training windows using DataFrame operations.

Each turn is rendered as `<turn>ROLE<text>TEXT</turn>` followed by a newline. Roles and texts are
escaped by doubling backslashes and inserting a backslash after the `<` of the three control
strings. Control strings therefore appear only in the template, and the escaping is reversible.

Turns are assigned to windows by prefix sums of their token counts and are never split. A window
starts with *repeated* turns: the conversation's initial system turn and as much recent history as
fits. These are excluded from the loss, so each assistant text is a target in exactly one window.

Edge cases: a null role or text is treated as empty, and rows with a null `conv_id` form one
conversation. Null `turn` values sort first, and ties are broken by role and text prefix. Duplicate
rows are kept as separate turns. An oversized turn gets its own window, marked `over_budget`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertloom.operators.timeline import Timeline, latest, previous, running_sum

TURN_START, TEXT_START, TURN_END = CONTROL_STRINGS = "<turn>", "<text>", "</turn>"
# Per-turn token overhead: the control strings, the role and the newline.
_TEMPLATE_TOKENS = 5


@dataclass(frozen=True)
class TokenBudget:
    """A window's total token limit, and the limits on repeated history within it."""

    tokens: int = 1024
    history_tokens: int = 256
    history_turns: int = 2


def escape(text: Column) -> Column:
    lookahead = "|".join(control[1:] for control in CONTROL_STRINGS)
    return F.regexp_replace(text, rf"\\|<(?={lookahead})", r"$0\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(.)", "$1")


def estimate_tokens(text: Column) -> Column:
    """Estimate the token count as one per symbol and one per run of up to eight alphanumerics."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]{1,8}|\S"))


def format_windows(
    turns: DataFrame,
    budget: TokenBudget = TokenBudget(),
    text_tokens: Column | None = None,
) -> DataFrame:
    """Pack `turns` (conv_id, turn, role, text) into windows keyed by `conv_id` and `first_turn`.

    `first_turn` is the zero-based index of the window's first non-repeated turn. Each window has
    its formatted `text`, `n_tokens`, `over_budget`, the repeated turn count `n_repeated`, and the
    loss mask as `loss_spans` (start, length) in code points of `text`. Pass a tokenizer's counts
    as `text_tokens` to override the estimate. Long conversations are distributed across tasks.
    """
    assigned_turns = _with_history(
        _assign_windows(_format_turns(turns, text_tokens), budget), budget.history_turns
    )
    windows = assigned_turns.groupBy("conv_id", "window").agg(
        F.min("number").alias("first_turn"),
        F.expr("sort_array(collect_list(struct(number, block, target))) AS own"),
        F.sum("tokens").alias("own_tokens"),
        F.expr("min_by(IF(number > 0, system, NULL), number) AS system"),
        F.min_by("history", "number").alias("history"),
    )
    required_tokens = "own_tokens + coalesce(system.tokens, 0)"
    remaining_tokens = f"{budget.tokens} - ({required_tokens})"
    history_expr = f"filter(history, turn -> turn.reach <= least({remaining_tokens}, {budget.history_tokens}))"
    # Each loss span ends just before its turn's closing tag.
    spans_expr = f"""aggregate(
        own,
        struct(
            length(head) AS at, cast(array() AS array<struct<start: int, length: int>>) AS spans),
        (done, turn) -> struct(
            done.at + length(turn.block) AS at,
            IF(turn.target = 0, done.spans, done.spans || array(struct(
                done.at + length(turn.block) - {len(TURN_END) + 1} - turn.target AS start,
                turn.target AS length))) AS spans),
        done -> done.spans)"""
    return (
        windows.withColumn("history", F.expr(history_expr))
        .withColumn("head", F.expr("concat_ws('', system.block, history.block)"))
        .withColumn(
            "n_tokens",
            F.expr(f"{required_tokens} + coalesce(array_max(history.reach), 0)"),
        )
        .selectExpr(
            "conv_id",
            "first_turn",
            "concat_ws('', head, own.block) AS text",
            "n_tokens",
            f"n_tokens > {budget.tokens} AS over_budget",
            "size(history) + int(system IS NOT NULL) AS n_repeated",
            f"{spans_expr} AS loss_spans",
        )
    )


def parse_windows(windows: DataFrame) -> DataFrame:
    """Parse each window's text, adding its non-repeated `turns` (role, text) and loss `targets`."""

    def parse_turn(block: Column) -> Column:
        role = F.substring_index(block, TEXT_START, 1)
        return F.struct(
            unescape(F.substr(role, F.lit(len(TURN_START) + 1))).alias("role"),
            unescape(F.substring_index(block, TEXT_START, -1)).alias("text"),
        )

    def extract_target(span: Column) -> Column:
        return unescape(F.substr("text", span["start"] + 1, span["length"]))

    blocks = F.split("text", f"{TURN_END}\n")
    new_blocks = F.filter(
        blocks, lambda block, index: (index >= F.col("n_repeated")) & (block != "")
    )
    return windows.withColumns(
        {
            "turns": F.transform(new_blocks, parse_turn),
            "targets": F.transform("loss_spans", extract_target),
        }
    )


def digest_conversations(windows: DataFrame) -> DataFrame:
    """Compute digests of each conversation's turns and targets to validate formatted windows.

    Unlike formatting, SHA-256 requires collecting a whole conversation's text into one row.
    """
    parsed_windows = parse_windows(windows).selectExpr(
        "conv_id",
        "first_turn",
        "size(turns) AS n_turns",
        "length(text) AS chars",
        r"concat_ws('', transform(turns, t -> concat(t.role, '\n', t.text, '\n'))) AS said",
        "concat_ws('', targets) AS loss",
    )
    return (
        parsed_windows.groupBy("conv_id")
        .agg(
            F.expr("sum(n_turns) AS n_turns"),
            F.expr("sum(length(loss)) AS loss_chars"),
            F.expr("sum(chars) AS formatted_chars"),
            F.expr("sort_array(collect_list(struct(first_turn, said, loss))) AS parts"),
        )
        .selectExpr(
            "conv_id",
            "n_turns",
            "sha2(concat_ws('', parts.said), 256) AS turns_sha256",
            "loss_chars",
            "sha2(concat_ws('', parts.loss), 256) AS loss_sha256",
            "formatted_chars",
            "bigint(size(parts)) AS n_windows",
        )
    )


def _format_turns(turns: DataFrame, text_tokens: Column | None) -> DataFrame:
    """Render each turn as a `block`, with its token count (`tokens`) and loss length (`target`)."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    token_count = (
        estimate_tokens(text)
        if text_tokens is None
        else F.greatest(text_tokens, F.lit(0))
    )
    block = F.format_string(
        f"{TURN_START}%s{TEXT_START}%s{TURN_END}\n", escape(role), escape(text)
    )
    return turns.select(
        "conv_id",
        "turn",
        F.substring(F.concat_ws("\n", role, text), 1, 48).alias("opening"),
        F.xxhash64(role, text).alias("content"),
        # Tiebreaker for duplicate rows, whose relative order does not matter.
        F.monotonically_increasing_id().alias("copy"),
        (role == "system").alias("is_system"),
        block.alias("block"),
        (token_count + _TEMPLATE_TOKENS).cast("bigint").alias("tokens"),
        F.when(role == "assistant", F.length(escape(text)))
        .otherwise(0)
        .alias("target"),
    )


def _assign_windows(blocks: DataFrame, budget: TokenBudget) -> Timeline:
    """Add each turn's `number`, its `window`, and its conversation's `system` turn.

    Tokens after the system turn are divided into equal strides, and each turn is assigned to the
    stride in which it ends. Any overlap with earlier strides counts against the history budget;
    a turn whose overlap exceeds that budget gets its own window.
    """
    stride_expr = f"greatest({budget.tokens - budget.history_tokens} - retained, 1)"
    return (
        Timeline.of(blocks, ["conv_id"], ["turn", "opening", "content", "copy"])
        .scan(number=running_sum("1"), through=running_sum("tokens"))
        .derive(number="number - 1")
        .scan(
            system=latest("IF(number = 0 AND is_system, struct(block, tokens), NULL)")
        )
        .derive(retained="coalesce(system.tokens, 0)")
        .derive(through="through - retained", stride=stride_expr)
        .derive(strides="greatest(through - 1, 0) DIV stride")
        .derive(
            fits=f"(strides + 1) * stride - (through - tokens) + retained <= {budget.tokens}"
        )
        .derive(window="IF(through = 0, 1, 2 * strides + int(fits))")
    )


def _with_history(timeline: Timeline, history_turns: int) -> DataFrame:
    """Add each turn's preceding turns as `history`, an array of (reach, block).

    `reach` is the token count from the start of that earlier turn to the start of the current one.
    """
    timeline = timeline.derive(
        history="cast(array() AS array<struct<reach: bigint, block: string>>)"
    )
    extended_history = """transform(
        history || array(struct(0L AS reach, block)),
        turn -> struct(turn.reach + tokens AS reach, turn.block AS block))"""
    for _ in range(history_turns):
        timeline = timeline.scan(
            earlier=previous(f"IF(through > 0, {extended_history}, NULL)")
        )
        timeline = timeline.derive(history="coalesce(earlier, array())")
    return timeline.rows
