"""Build a trigram inverted index and compile regular expressions into Boolean trigram queries for prefiltering.

This follows Cox, "Regular Expression Matching with a Trigram Index" (2012). The index and queries are lowercased,
so one index serves both case-sensitive and case-insensitive patterns. A query may produce false positives, but
never false negatives.
"""

from __future__ import annotations

import re
import warnings
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from re import _parser as syntax
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmill.functions.columns import all_of, any_of
from lendmill.llm.columns import evaluate_once, text_or_empty

# Above these limits, alternatives are not selective enough to justify reading their postings.
_MAX_CLASS_SIZE = 8
_MAX_EXPANSIONS = 32

_REPEATS = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)
_ZERO_WIDTH_OPS = (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT)

Nodes = Sequence[tuple[Any, Any]]


@dataclass(frozen=True)
class TrigramQuery:
    """A predicate on a text's trigrams: the AND or OR of `parts`, each of which is a trigram or a subquery."""

    needs_all: bool
    parts: frozenset[TrigramQuery | str]

    def trigrams(self) -> set[str]:
        return {
            trigram
            for part in self.parts
            for trigram in ({part} if isinstance(part, str) else part.trigrams())
        }

    def holds(self, doc_trigrams: Column) -> Column:
        """Return whether the `doc_trigrams` array satisfies this query."""
        parts = sorted(
            self.parts,
            key=lambda part: (
                [part] if isinstance(part, str) else sorted(part.trigrams())
            ),
        )
        predicates = [
            (
                F.array_contains(doc_trigrams, part)
                if isinstance(part, str)
                else part.holds(doc_trigrams)
            )
            for part in parts
        ]
        return (
            all_of([F.lit(True), *predicates]) if self.needs_all else any_of(predicates)
        )


MATCH_ALL = TrigramQuery(True, frozenset())


def build_query(pattern: str) -> TrigramQuery:
    """Build the query a text must satisfy to match the Java regex `pattern`, or `MATCH_ALL` if no trigram is required.

    The pattern is parsed with Python's regex parser, so Java-only syntax also falls back to `MATCH_ALL`.
    """
    has_nested_class = re.search(r"\[(?:\\.|[^\]\\])*\[", pattern)
    with warnings.catch_warnings(action="error", category=FutureWarning):
        try:
            return (
                MATCH_ALL
                if has_nested_class
                else _query_for_nodes(syntax.parse(pattern, re.ASCII))
            )
        except (re.error, FutureWarning, ValueError):
            return MATCH_ALL


def build_index(
    docs: DataFrame, vocabulary: Collection[str] | None = None
) -> DataFrame:
    """Build (`trigram`, `doc_id`) postings from full texts. Null texts and those under three characters have none.

    The full index is as large as the corpus and is worthwhile when stored for future patterns. If the patterns
    are known, pass their trigrams as `vocabulary` to build only the posting lists they need.
    """
    lowercased = F.lower(text_or_empty())
    if vocabulary is None:
        doc_trigrams = F.array_distinct(
            F.regexp_extract_all(lowercased, F.lit("(?s)(?=(...))."), 1)
        )
    else:
        vocab_array = F.lit(sorted(vocabulary)).cast("array<string>")
        doc_trigrams = evaluate_once(
            lowercased,
            lambda text: F.filter(vocab_array, lambda trigram: text.contains(trigram)),
        )
    return docs.select(F.explode(doc_trigrams).alias("trigram"), "doc_id")


def collect_trigrams(queries: Iterable[TrigramQuery]) -> set[str]:
    return {trigram for query in queries for trigram in query.trigrams()}


def candidates(index: DataFrame, queries: Mapping[str, TrigramQuery]) -> DataFrame:
    """Return each `doc_id` whose postings satisfy any of `queries`, with the matching query names in `satisfied`.

    All posting lists are intersected in one aggregation, whose per-document state is bounded by the queries' trigrams.
    """
    postings_df = index.filter(
        F.col("trigram").isin(sorted(collect_trigrams(queries.values())))
    )
    doc_trigrams_df = postings_df.groupBy("doc_id").agg(
        F.collect_set("trigram").alias("present")
    )
    query_names = F.array(
        *(
            F.when(query.holds(F.col("present")), name)
            for name, query in queries.items()
        )
    )
    matched_df = doc_trigrams_df.select(
        "doc_id", F.array_compact(query_names.cast("array<string>")).alias("satisfied")
    )
    return matched_df.filter(F.size("satisfied") > 0)


def _combine_queries(needs_all: bool, queries: Iterable[TrigramQuery]) -> TrigramQuery:
    parts = frozenset(queries)
    if not needs_all and MATCH_ALL in parts:
        return MATCH_ALL
    parts -= {MATCH_ALL}
    return next(iter(parts)) if len(parts) == 1 else TrigramQuery(needs_all, parts)


def _query_for_literals(literals: Collection[str]) -> TrigramQuery:
    """Build a query for texts that contain any of `literals`."""
    minimal_literals = [
        text
        for text in literals
        if not any(other != text and other in text for other in literals)
    ]
    trigram_sets = (
        frozenset(text[i : i + 3] for i in range(len(text) - 2))
        for text in minimal_literals
    )
    return _combine_queries(
        False, (TrigramQuery(True, trigrams) for trigrams in trigram_sets)
    )


def _query_for_nodes(nodes: Nodes) -> TrigramQuery:
    """Expand runs of consecutive nodes into bounded sets of literals, and require one literal from each run."""
    required_queries, run_literals = [], {""}
    for op, args in nodes:
        expansions = _expand_node(op, args)
        if extended_literals := _concat_expansions(run_literals, expansions):
            run_literals = extended_literals
        else:
            required_queries += [
                _query_for_literals(run_literals),
                MATCH_ALL if expansions else _query_for_subpattern(op, args),
            ]
            run_literals = expansions or {""}
    return _combine_queries(
        True, [*required_queries, _query_for_literals(run_literals)]
    )


def _query_for_subpattern(op: Any, args: Any) -> TrigramQuery:
    if op is syntax.SUBPATTERN:
        return _query_for_nodes(_group_content(args))
    if op is syntax.BRANCH:
        return _combine_queries(False, map(_query_for_nodes, args[1]))
    if op in _REPEATS:
        min_repeats, _, body = args
        return _query_for_nodes(list(body) * min(min_repeats, 3))
    return MATCH_ALL


def _group_content(args: tuple) -> Nodes:
    _, added_flags, _, nodes = args
    if added_flags & re.UNICODE:
        raise ValueError("Unicode case folding matches more than lower-casing shows.")
    return nodes


def _concat_expansions(prefixes: set[str], suffixes: set[str]) -> set[str]:
    return (
        {prefix + suffix for prefix in prefixes for suffix in suffixes}
        if len(prefixes) * len(suffixes) <= _MAX_EXPANSIONS
        else set()
    )


def _spellings(alternatives: Iterable[Nodes]) -> set[str]:
    """Return all strings matched by any of `alternatives`, lowercased, or an empty set if there are too many."""
    expansions: set[str] = set()
    for nodes in alternatives:
        branch_expansions = {""}
        for node in nodes:
            branch_expansions = _concat_expansions(
                branch_expansions, _expand_node(*node)
            )
        expansions |= branch_expansions
        if not branch_expansions or len(expansions) > _MAX_EXPANSIONS:
            return set()
    return expansions


def _expand_node(op: Any, args: Any) -> set[str]:
    if op is syntax.LITERAL:
        # Printable ASCII only: other characters may case-fold by context or have escapes that Java reads differently.
        return {chr(args).lower()} if " " <= chr(args) <= "~" else set()
    if op is syntax.RANGE:
        return _spellings(
            [(syntax.LITERAL, code_point)] for code_point in range(args[0], args[1] + 1)
        )
    if op is syntax.IN:
        members = _spellings([member] for member in args)
        return members if len(members) <= _MAX_CLASS_SIZE else set()
    if op is syntax.SUBPATTERN:
        return _spellings([_group_content(args)])
    if op is syntax.BRANCH:
        return _spellings(args[1])
    if op in _REPEATS and args[1] <= _MAX_EXPANSIONS:
        min_repeats, max_repeats, body = args
        return _spellings(
            list(body) * n_repeats for n_repeats in range(min_repeats, max_repeats + 1)
        )
    return {""} if op in _ZERO_WIDTH_OPS else set()
