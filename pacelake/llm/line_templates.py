"""Boilerplate line removal by template mining, using a fixed-depth parse tree as in Drain (He et al., 2017).

Drain processes lines sequentially. This variant uses the same tree but works from counts, so the
result is independent of line order and every step is an aggregation or an equi-join:

1. Mask tokens containing a digit with the wildcard. Assign each line to a leaf by its token count and
   leading tokens.
2. Within a leaf, treat a token as constant at a position if it is frequent there. Mask a line's other
   tokens, unless too few constants would remain. The result is the line's draft template.
3. Use the frequent drafts of a leaf as its templates. Assign each line the most frequent template that
   it is similar to, falling back to its draft.
4. For lines whose template does not recur yet, recursively split the leaf by their recurring tokens,
   until each line matches a template or has too few recurring tokens left to form one.

The frequency threshold includes a minimum share of the leaf, so steps 2 and 3 find only its most common
templates. Step 4 finds the rest: a line is dropped if the tokens it shares with lines from
``min_documents`` documents are sufficient for a template, regardless of the other lines in its leaf.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacelake.llm.corpus import (
    TEXT_KEY,
    WORD_PATTERN,
    pack_passthrough_columns,
    select_keyed_texts,
    text_version,
    unpack_passthrough_columns,
)
from pacelake.operators.joins import broadcast_if_small, lookup
from pacelake.workspace import write_and_read_back

WILDCARD = "<*>"

_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
_TOKEN_WITH_DIGIT_PATTERN = r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*+"
_LINE_KEY = [*TEXT_KEY, "line_no"]
_MEMBER_COLUMNS = ["node", *_LINE_KEY, "settled", "n_tokens"]


@dataclass(frozen=True)
class TemplateTree:
    """Template mining settings. A template is recurring if it appears in at least ``min_documents`` documents.

    ``similarity`` is the fraction of a line's non-leading tokens that must be constant in its template.
    If that allows a short line no wildcard, it may still have one, provided its other tokens (including
    the leading ones) reach that fraction and contain a word. Leading tokens can vary only as numbers.

    A template covering at least ``min_share`` of its leaf's lines is found without splitting the leaf.
    """

    min_documents: int = 10
    leading_tokens: int = 2
    similarity: float = 0.6
    min_share: float = 0.1

    def __post_init__(self):
        if self.min_documents < 2 or self.leading_tokens < 1:
            raise ValueError(
                "A template recurs in two documents or more, and a leaf has a leading token"
            )
        if not (0 < self.similarity <= 1 and 0 < self.min_share <= 1):
            raise ValueError("Shares lie above 0 and at most at 1")

    def is_enough(self, line_count: Column) -> Column:
        return line_count >= F.greatest(
            F.lit(self.min_documents), self.min_share * F.col("leaf_lines")
        )

    def is_similar(self, tokens: Column, template: Column) -> Column:
        matching_tokens = F.zip_with(
            tokens, template, lambda token, expected: F.when(token == expected, token)
        )
        return self.suffice(F.array_compact(matching_tokens), F.size(tokens))

    def suffice(self, constants: Column, n_tokens: Column) -> Column:
        """Return whether ``constants`` are sufficient to form a template for a line of ``n_tokens`` tokens."""
        n_constants = F.size(constants)
        n_trailing = n_tokens - self.leading_tokens
        mostly_constant = (
            n_constants - self.leading_tokens >= self.similarity * n_trailing
        )
        single_wildcard = (n_constants == n_tokens - 1) & (
            n_constants >= self.similarity * n_tokens
        )
        has_word = _has_word(F.array_join(constants, " "))
        return (n_constants == n_tokens) | (
            (n_trailing > 0) & (mostly_constant | (single_wildcard & has_word))
        )


def drop_template_lines(
    docs: DataFrame, tree: TemplateTree = TemplateTree(), keep_first: bool = False
) -> DataFrame:
    """Remove lines whose template recurs across documents from ``text``; add ``n_lines`` and ``n_dropped``.

    With ``keep_first``, a template's lines are kept in the document with the lowest id, so one copy of
    a heavily duplicated text is retained. Lines are split on LF, and retained lines are not modified.

    Null texts and blank lines are preserved, and a text can end up empty. Rows that share an id count
    as one document, and each is cleaned. Rows with a null id are unchanged. Other columns pass through
    unless an output column replaces them. Empty input produces empty output.
    """
    recurring_lines = find_recurring_lines(docs, tree)
    if keep_first:
        recurring_lines = recurring_lines.filter(
            F.col("doc_id") != F.col("first_doc_id")
        )
    dropped = recurring_lines.groupBy(*TEXT_KEY).agg(
        F.collect_set("line_no").alias("dropped")
    )

    rows = docs.select(
        "doc_id", text_version().alias("version"), pack_passthrough_columns(docs)
    ).join(dropped, TEXT_KEY, "left")
    text = F.col("carried.text")
    all_lines = F.col("lines")
    retained_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size(all_lines) - 1), "dropped"
    )
    cleaned_text = F.array_join(
        F.transform(retained_line_nos, lambda line_no: all_lines[line_no]), "\n"
    )
    return unpack_passthrough_columns(
        rows.withColumn("lines", F.split(text, "\n")),
        text=F.when(F.col("dropped").isNull(), text).otherwise(cleaned_text),
        n_lines=F.coalesce(F.array_size(all_lines), F.lit(0)).cast("bigint"),
        n_dropped=F.coalesce(F.array_size("dropped"), F.lit(0)).cast("bigint"),
    )


def find_recurring_lines(
    docs: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Return the lines that match a recurring ``template``, with its ``n_documents`` and ``first_doc_id``.

    ``line_no`` is zero-based. A line that matches several templates adds to the support of each, but is
    returned and counted under only one.
    """
    lines = _get_candidate_lines(docs, tree)
    token_counts = _count_tokens_by_position(lines, tree)
    lines = write_and_read_back(
        _with_templates(
            write_and_read_back(_with_draft_templates(lines, token_counts, tree)), tree
        )
    )
    n_documents = F.count_distinct("doc_id").alias("n_documents")
    recurring_templates = write_and_read_back(
        lines.groupBy("template")
        .agg(n_documents)
        .filter(F.col("n_documents") >= tree.min_documents)
    )
    lines = lookup(lines, broadcast_if_small(recurring_templates), ["template"])
    lines = lines.withColumn("settled", F.col("n_documents").isNotNull())

    match_dfs = [
        lines.filter("settled").select(*_LINE_KEY, "template"),
        *_mine_rare_templates(lines, token_counts, tree),
    ]
    matches = reduce(DataFrame.unionByName, match_dfs)
    template_stats = matches.groupBy("template").agg(
        n_documents, F.min("doc_id").alias("first_doc_id")
    )
    return lookup(matches, write_and_read_back(template_stats), ["template"], "inner")


def _mask_digit_tokens(line: Column) -> Column:
    return F.regexp_replace(line, _TOKEN_WITH_DIGIT_PATTERN, WILDCARD)


def _has_word(line: Column) -> Column:
    """Return whether a word remains after masking. Number-only lines are content, not template variables."""
    return F.replace(_mask_digit_tokens(line), F.lit(WILDCARD)).rlike(WORD_PATTERN)


def _get_candidate_lines(docs: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return the normalised lines whose leaf is large enough to contain a recurring template.

    This filters out most prose lines before tokenisation.
    """
    line = F.col("line")
    n_spaces = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" ")))
    lines = (
        select_keyed_texts(docs)
        .select(*TEXT_KEY, F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
        .filter(line.rlike(WORD_PATTERN))
        .withColumn(
            "line", F.trim(F.regexp_replace(line, _IRREGULAR_WHITESPACE_PATTERN, " "))
        )
        .withColumn(
            "leaf",
            F.xxhash64(
                n_spaces,
                _mask_digit_tokens(F.substring_index(line, " ", tree.leading_tokens)),
            ),
        )
    )
    leaf_sizes = lines.groupBy("leaf").agg(F.count("*").alias("leaf_lines"))
    large_leaves = write_and_read_back(
        leaf_sizes.filter(F.col("leaf_lines") >= tree.min_documents)
    )
    candidates = lookup(lines, broadcast_if_small(large_leaves), ["leaf"], "inner")
    return write_and_read_back(
        candidates.withColumn(
            "line", F.when(_has_word(line), _mask_digit_tokens(line)).otherwise(line)
        )
    )


def _count_tokens_by_position(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Count lines by leaf, position and token. Tokens too rare to recur collapse into one null row per position."""
    may_recur = F.col("count") >= tree.min_documents
    return write_and_read_back(
        lines.select(
            "leaf",
            "leaf_lines",
            F.posexplode(F.split("line", " ")).alias("place", "token"),
        )
        .groupBy("leaf", "leaf_lines", "place", "token")
        .count()
        .withColumns(
            {name: F.when(may_recur, F.col(name)) for name in ("token", "count")}
        )
        .distinct()
    )


def _with_draft_templates(
    lines: DataFrame, token_counts: DataFrame, tree: TemplateTree
) -> DataFrame:
    constants = (
        token_counts.groupBy("leaf", "place")
        .agg(
            F.collect_list(
                F.when(tree.is_enough(F.col("count")), F.col("token"))
            ).alias("choices")
        )
        .groupBy("leaf")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "choices")))["choices"].alias(
                "constants"
            )
        )
    )

    def mask_variable_token(token: Column, constant_tokens: Column) -> Column:
        return F.when(F.array_contains(constant_tokens, token), token).otherwise(
            WILDCARD
        )

    draft = F.when(
        tree.is_similar(F.col("tokens"), F.col("general")), F.array_join("general", " ")
    )
    return (
        lookup(lines, constants, ["leaf"], "inner")
        .withColumn("tokens", F.split("line", " "))
        .withColumn("general", F.zip_with("tokens", "constants", mask_variable_token))
        .select(*lines.columns, F.coalesce(draft, "line").alias("draft"))
    )


def _with_templates(lines_with_drafts: DataFrame, tree: TemplateTree) -> DataFrame:
    templates = (
        lines_with_drafts.groupBy("leaf", "leaf_lines", "draft")
        .count()
        .filter(tree.is_enough(F.col("count")))
        .groupBy("leaf")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "draft")), asc=False)[
                "draft"
            ].alias("templates")
        )
    )
    similar_templates = F.filter(
        "templates",
        lambda template: tree.is_similar(F.col("tokens"), F.split(template, " ")),
    )
    return (
        lookup(lines_with_drafts, templates, ["leaf"])
        .withColumn("tokens", F.split("line", " "))
        .select(
            *_LINE_KEY,
            "leaf",
            "line",
            F.coalesce(F.get(similar_templates, 0), "draft").alias("template"),
        )
    )


def _mine_rare_templates(
    lines: DataFrame, token_counts: DataFrame, tree: TemplateTree
) -> Iterator[DataFrame]:
    """Yield the newly matched lines at each level below the leaves.

    Lines that are already matched (``settled``) still count towards support. The search terminates
    because every node has fewer lines than its parent.
    """
    members = _init_nodes_from_leaves(lines, token_counts, tree)
    while (
        not (members := _with_recurring_tokens(members, tree))
        .filter(~F.col("settled"))
        .isEmpty()
    ):
        matches = write_and_read_back(_match_majority_templates(members, tree))
        yield matches
        is_matched = F.col("settled") | F.col("template").isNotNull()
        members = _build_next_level(
            lookup(members, matches, _LINE_KEY).withColumn("settled", is_matched), tree
        )


def _init_nodes_from_leaves(
    lines: DataFrame, token_counts: DataFrame, tree: TemplateTree
) -> DataFrame:
    """Create one node per leaf, reducing each line to its frequent tokens.

    Identical lines are capped at ``min_documents`` documents, which is enough to establish recurrence.
    Unmatched lines are always below the cap.
    """
    rank = F.dense_rank().over(Window.partitionBy("leaf", "line").orderBy("doc_id"))
    tokens = (
        lines.withColumn("rank", rank)
        .filter((F.col("rank") <= tree.min_documents) & _has_word(F.col("line")))
        .withColumns({"node": F.col("leaf"), "n_tokens": F.size(F.split("line", " "))})
        .select(
            *_MEMBER_COLUMNS, F.posexplode(F.split("line", " ")).alias("place", "token")
        )
    )
    frequent_tokens = token_counts.filter(F.col("token").isNotNull()).select(
        F.col("leaf").alias("node"), "place", "token"
    )
    return write_and_read_back(
        lookup(
            tokens,
            broadcast_if_small(frequent_tokens),
            frequent_tokens.columns,
            "left_semi",
        )
        .groupBy(*_MEMBER_COLUMNS)
        .agg(F.collect_set(F.struct("place", "token")).alias("tokens"))
        .filter(tree.suffice(F.col("tokens.token"), F.col("n_tokens")))
    )


def _with_recurring_tokens(members: DataFrame, tree: TemplateTree) -> DataFrame:
    """Keep tokens that recur in the node and appear in an unmatched line; drop lines left with too few.

    Tokens are sorted by ascending frequency. ``holders`` is a fingerprint of the set of lines containing a token.
    """
    token_key = ["node", "place", "token"]
    tokens = members.select(*_MEMBER_COLUMNS, F.inline("tokens")).select(
        *_MEMBER_COLUMNS, "place", "token"
    )
    recurring_tokens = write_and_read_back(
        tokens.groupBy(*token_key)
        .agg(
            F.count_distinct("doc_id").alias("n_documents"),
            F.count("*").alias("lines"),
            F.bit_xor(F.xxhash64(*_LINE_KEY)).alias("holders"),
            F.bool_and("settled").alias("all_settled"),
        )
        .filter((F.col("n_documents") >= tree.min_documents) & ~F.col("all_settled"))
        .select(*token_key, "lines", "holders")
    )
    return write_and_read_back(
        lookup(tokens, recurring_tokens, token_key, "inner")
        .groupBy(*_MEMBER_COLUMNS)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("lines", "holders", "place", "token"))
            ).alias("tokens")
        )
        .filter(tree.suffice(F.col("tokens.token"), F.col("n_tokens")))
    )


def _node_line_count() -> Column:
    """Return the node's size: the count of a line's most frequent token, as all its lines share the leading tokens."""
    return F.element_at("tokens", -1)["lines"]


def _match_majority_templates(members: DataFrame, tree: TemplateTree) -> DataFrame:
    """Assign each unmatched line the matching recurring template with the highest support.

    A node's template consists of the tokens that appear in a majority of its lines.
    """
    majority_tokens = F.filter(
        "tokens", lambda token: 2 * token["lines"] > _node_line_count()
    )
    similar_lines = members.withColumn("tokens", majority_tokens).filter(
        tree.suffice(F.col("tokens.token"), F.col("n_tokens"))
    )
    wildcards = F.transform(
        F.array_except(F.sequence(F.lit(0), F.col("n_tokens") - 1), "constants.place"),
        lambda position: F.struct(
            position.alias("place"), F.lit(WILDCARD).alias("token")
        ),
    )
    template = F.array_join(
        F.sort_array(F.concat("constants", wildcards))["token"], " "
    )
    templates = (
        similar_lines.select("node", "n_tokens", "doc_id", F.inline("tokens"))
        .groupBy("node", "n_tokens")
        .agg(
            F.count_distinct("doc_id").alias("support"),
            F.collect_set(F.struct("place", "token")).alias("constants"),
        )
        .filter(F.col("support") >= tree.min_documents)
        .select("node", "support", template.alias("template"))
    )
    matches = lookup(
        similar_lines.filter(~F.col("settled")), templates, ["node"], "inner"
    )
    return matches.groupBy(*_LINE_KEY).agg(
        F.max(F.struct("support", "template"))["template"].alias("template")
    )


def _build_next_level(members: DataFrame, tree: TemplateTree) -> DataFrame:
    """Split the nodes that have unmatched lines. Nodes that just shrank by 25% or more are recounted first."""
    node_stats = members.groupBy("node").agg(
        F.count("*").alias("left"), F.bool_and("settled").alias("all_settled")
    )
    members = write_and_read_back(
        lookup(members, node_stats.filter(~F.col("all_settled")), ["node"], "inner")
    )
    needs_recount = 4 * F.col("left") <= 3 * _node_line_count()
    return write_and_read_back(
        members.filter(needs_recount)
        .select(*_MEMBER_COLUMNS, "tokens")
        .unionByName(_split_into_child_nodes(members.filter(~needs_recount), tree))
    )


def _split_into_child_nodes(members: DataFrame, tree: TemplateTree) -> DataFrame:
    """Assign each line to one child node per token that could be the rarest in its template.

    The child keeps the line's sorted tokens from that one onwards. This ensures that all lines of a
    template share a child, even if the words at its wildcard positions also recur.
    """
    tokens = F.col("tokens")

    def is_split_point(start: Column) -> Column:
        same_lines_as_previous = tokens[start]["holders"].eqNullSafe(
            F.get(tokens, start - 1)["holders"]
        )
        return (tokens[start]["lines"] < _node_line_count()) & ~same_lines_as_previous

    start = F.col("start")
    children = (
        members.withColumn(
            "start",
            F.explode(
                F.filter(F.sequence(F.lit(0), F.size(tokens) - 1), is_split_point)
            ),
        )
        .withColumn("node", F.xxhash64("node", tokens[start]["holders"]))
        .select(
            *_MEMBER_COLUMNS, F.slice(tokens, start + 1, F.size(tokens)).alias("tokens")
        )
        .filter(tree.suffice(F.col("tokens.token"), F.col("n_tokens")))
    )
    return lookup(
        children,
        children.filter(~F.col("settled")).select("node").distinct(),
        ["node"],
        "left_semi",
    )
