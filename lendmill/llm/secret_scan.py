"""Detect and redact credentials in text using only Spark SQL expressions.

A trigram index prefilters the candidate documents for each rule, and the rule's regex runs only on those
candidates. Rules without a required trigram run on every document.

Only postings are shuffled, never document text. Candidates are broadcast as a bounded-size bitmap with one hashed
bit per (document, rule) pair. A hash collision costs an extra regex check but does not affect the results.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmill.functions.columns import is_true, coalesce_zero, build_struct
from lendmill.llm import trigrams
from lendmill.llm.columns import evaluate_once, prefix_scan
from lendmill.runtime import materialize


@dataclass(frozen=True)
class Rule:
    """A secret detection rule. Matches of the Java regex `pattern` are leftmost, non-overlapping and never empty.

    The secret is the capturing `group`, which must end where the match ends. A match whose secret is shorter
    than `min_length` is dropped, but still consumes its input. A span covers only the secret, unless
    `whole_match` is set to include the matched prefix, such as the variable name in an assignment.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


GENERIC_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    Rule("access", "AKIA[A-Z0-9]{12,}"),
    Rule("hex", "[0-9a-f]{32,}"),
)
# Credentials identified by a documented prefix or delimiter.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,24}KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]{0,24}KEY-----",
    ),
    Rule("github", "gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule(
        "jwt",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}",
    ),
    Rule("bearer", r"(?i)bearer\x20+([A-Za-z0-9+/_.=~-]{32,})", group=1),
    Rule("url_password", r"://[^\s:/@]+:([^\s:/@]+)(?=@)", group=1),
)
DEFAULT_RULES = GENERIC_RULES + FORMAT_RULES
REDACTION_MARKER = "[REDACTED]"
# Maximum number of 64-bit rows in the candidate bitmap. 30 million candidates set about 10% of its bits.
BITMAP_ROWS = 2**22

_BLOCK_CHARS = 1024


def find_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    index: DataFrame | None = None,
    bitmap_rows: int = BITMAP_ROWS,
) -> DataFrame:
    """Return `doc_id` and the secret `spans` (`kind`, `start`, `end`) for each row of `docs`.

    Offsets are zero-based, end-exclusive and in code points. Spans are sorted by start, then by rule order; spans
    of different kinds may overlap. `index` is a precomputed `trigrams.build_index` of `docs`; if omitted, only the
    posting lists the rules need are built. Null and empty texts have no spans. Rows with a null or duplicate id
    share postings, but each is verified against its own text. Other columns are ignored.
    """
    return _with_secret_spans(
        docs.select("doc_id", "text"), rules, index, bitmap_rows
    ).select("doc_id", "spans")


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    index: DataFrame | None = None,
    marker: str = REDACTION_MARKER,
    bitmap_rows: int = BITMAP_ROWS,
) -> DataFrame:
    """Replace every secret in the `text` column with `marker`. Overlapping secrets share one marker.

    All rows and columns are preserved. Texts without secrets, including nulls, are unchanged.
    """
    text = F.col("row.text").cast("string")
    redacted = evaluate_once(
        F.col("spans"),
        lambda spans: F.when(F.size(spans) > 0, _redact_spans(text, spans, marker)),
    )
    spans_df = _with_secret_spans(docs, rules, index, bitmap_rows)
    return spans_df.select(
        F.col("row").withField("text", F.coalesce(redacted, text)).alias("row")
    ).select("row.*")


def _with_secret_spans(
    docs: DataFrame, rules: Sequence[Rule], index: DataFrame | None, bitmap_rows: int
) -> DataFrame:
    queries = {rule.pattern: trigrams.build_query(rule.pattern) for rule in rules}
    indexed_queries = {
        pattern: query
        for pattern, query in queries.items()
        if query != trigrams.MATCH_ALL
    }
    if index is None:
        index = trigrams.build_index(
            docs, trigrams.collect_trigrams(indexed_queries.values())
        )
    bitmap_df = materialize(
        _build_bitmap(trigrams.candidates(index, indexed_queries), bitmap_rows)
    )
    keyed_df = docs.select(
        F.struct("*").alias("row"), "doc_id", _bitmap_slot(bitmap_rows)
    )
    text = F.col("row.text").cast("string")

    def apply_rule(rule: Rule, rule_index: int) -> Column:
        is_match = text.rlike(rule.pattern)
        if rule.pattern in indexed_queries:
            is_match = (
                is_true(
                    F.col("bits").bitwiseAND(_pattern_bitmask(F.lit(rule.pattern))) != 0
                )
                & is_match
            )
        return F.when(is_match, _find_spans(text, rule, rule_index)).otherwise(
            F.array()
        )

    sorted_spans = F.sort_array(
        F.concat(
            *(apply_rule(rule, rule_index) for rule_index, rule in enumerate(rules))
        )
    )
    spans = F.transform(
        sorted_spans,
        lambda span: build_struct(kind=span.kind, start=span.start, end=span.end),
    )
    return keyed_df.join(F.broadcast(bitmap_df), "slot", "left").withColumn(
        "spans", spans
    )


def _build_bitmap(candidates_df: DataFrame, max_rows: int) -> DataFrame:
    """Aggregate candidates into one `bits` mask per non-empty `slot`."""
    exploded_df = candidates_df.select(
        "doc_id", F.explode("satisfied").alias("pattern")
    )
    return exploded_df.groupBy(_bitmap_slot(max_rows)).agg(
        F.bit_or(_pattern_bitmask(F.col("pattern"))).alias("bits")
    )


def _bitmap_slot(max_rows: int) -> Column:
    """Return a document's bitmap row. Ids are hashed as strings, so a stored index may use a different id type."""
    return F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(max_rows)).alias(
        "slot"
    )


def _pattern_bitmask(pattern: Column) -> Column:
    position = F.pmod(
        F.hash(F.col("doc_id").cast("string"), F.hash(pattern)), F.lit(64)
    )
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), position)


def _find_spans(text: Column, rule: Rule, rule_index: int) -> Column:
    """Find a rule's spans from cumulative match and gap lengths, since Spark does not return match offsets."""
    matches, secrets = (
        F.regexp_extract_all(text, F.lit(rule.pattern), group)
        for group in (0, rule.group)
    )
    offset_deltas = F.zip_with(
        F.split(text, rule.pattern),
        matches,
        lambda gap, match: F.length(gap) + coalesce_zero(F.length(match)),
    )

    def get_span_length(span_text: Column, secret: Column) -> Column:
        return F.when(F.length(secret) >= rule.min_length, F.length(span_text))

    if rule.whole_match and rule.group:
        span_lengths = F.zip_with(matches, secrets, get_span_length)
    else:
        span_lengths = F.transform(
            secrets, lambda secret: get_span_length(secret, secret)
        )
    spans = F.zip_with(
        span_lengths,
        prefix_scan(offset_deltas, lambda acc, delta: acc + delta),
        lambda length, end: build_struct(
            start=end - length, order=rule_index, end=end, kind=rule.kind
        ),
    )
    return F.filter(spans, lambda span: span.start.isNotNull())


def _redact_spans(text: Column, spans: Column, marker: str) -> Column:
    """Replace `spans` with `marker`, slicing from blocks so `substr` does not rescan the text for every secret."""

    def build_redacted_text(precomputed: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            first_block, last_block = (
                F.floor(offset / _BLOCK_CHARS).cast("int") for offset in (start, end)
            )
            block_text = F.concat_ws(
                "",
                F.slice(
                    precomputed.blocks, first_block + 1, last_block - first_block + 1
                ),
            )
            return F.substr(block_text, start % _BLOCK_CHARS + 1, end - start)

        def redact_through_span(span: Column, index: Column) -> Column:
            prev_end = coalesce_zero(F.get(precomputed.reach, index - 1))
            return F.when(
                span.start >= prev_end,
                F.concat(slice_text(prev_end, span.start), F.lit(marker)),
            )

        return F.concat_ws(
            "",
            F.transform(spans, redact_through_span),
            F.substr(text, F.element_at(precomputed.reach, -1) + 1),
        )

    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_CHARS}}}+"), 0)
    return evaluate_once(
        build_struct(
            blocks=blocks,
            reach=prefix_scan(spans.end, lambda acc, end: F.greatest(acc, end)),
        ),
        build_redacted_text,
    )
