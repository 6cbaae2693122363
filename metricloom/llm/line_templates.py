"""Drop lines whose template recurs across documents, using only built-in SQL functions.

Lines are grouped by a fixed-depth parse tree, as in log parsing (He et al., "Drain", 2017). Tokens
containing a digit are masked, and each line is assigned to a leaf by its token count and leading
tokens. Within a leaf, a token with much lower support than the rest of its line is a variable
field. Drain learns this incrementally; this module uses counts, so row order does not matter.

Token comparison is the expensive step, so a prefilter excludes ordinary prose. Each line is split
into one more chunk (the ``stretch`` column) than its allowed number of fields, so a line with a
recurring template shares at least one whole chunk with other lines in its leaf. Only these
candidates are compared, after deduplication. Earlier stages shuffle only hashes. Counts are
pre-aggregated before every shuffle, so a line that appears in every document does not cause skew.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.llm.corpus import (
    apply_findings,
    document_key,
    materialize,
    text_or_empty,
)
from metricloom.llm.expressions import let
from metricloom.operators.frames import broadcast_if_small

WILDCARD = "<*>"
TOKEN_WITH_DIGIT = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"


@dataclass(frozen=True)
class TemplateTree:
    """Parse tree settings that control how lines are generalised into templates.

    A line shares its ``leading_tokens`` and at least ``similarity`` of its masked tokens with its
    template, which has at most ``max_fields`` variable fields in addition to the masked numbers.
    """

    leading_tokens: int = 2
    similarity: float = 0.7
    max_fields: int = 3

    def leaf(self, tokens: Column) -> Column:
        """Hash the root-to-leaf path: the token count followed by the leading tokens."""
        return F.xxhash64(F.size(tokens), F.slice(tokens, 1, self.leading_tokens))

    def allowed_fields(self, num_tokens: Column) -> Column:
        """Return the maximum number of variable fields for a line with ``num_tokens`` tokens."""
        similarity_limit = num_tokens - F.ceil(
            F.round(num_tokens * self.similarity, 6)
        ).cast("int")
        num_trailing = F.greatest(num_tokens - self.leading_tokens, F.lit(0))
        return F.least(similarity_limit, num_trailing, F.lit(self.max_fields))

    def stretches(self, tokens: Column) -> Column:
        """Hash each chunk of non-leading tokens with the leaf. Return null if no field is allowed."""
        num_trailing = F.size(tokens) - self.leading_tokens

        def hash_chunks(num_chunks: Column) -> Column:
            def hash_chunk(index: Column) -> Column:
                start, end = [
                    F.floor(num_trailing * k / num_chunks).cast("int")
                    for k in (index, index + 1)
                ]
                chunk_tokens = F.slice(
                    tokens, self.leading_tokens + start + 1, end - start
                )
                return F.xxhash64(self.leaf(tokens), index, chunk_tokens)

            return F.when(
                num_chunks > 1,
                F.transform(F.sequence(F.lit(0), num_chunks - 1), hash_chunk),
            )

        return let(self.allowed_fields(F.size(tokens)) + 1, hash_chunks)


def tokenize_and_mask(line: Column) -> Column:
    """Tokenize a line and mask its numbers. Mostly numeric lines count as data and stay unmasked."""

    def tokenize(text: Column) -> Column:
        return F.regexp_extract_all(text, F.lit(r"\S+"), 0)

    numeric_count = F.regexp_count(line, F.lit(TOKEN_WITH_DIGIT))
    should_mask = line.rlike("[0-9]") & (2 * numeric_count <= F.size(tokenize(line)))
    masked = F.regexp_replace(line, TOKEN_WITH_DIGIT, WILDCARD)
    return tokenize(F.when(should_mask, masked).otherwise(line))


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return (key, line_no, line) for every non-blank line."""
    texts = docs.select(document_key(), F.split(text_or_empty(), "\n").alias("lines"))
    lines = texts.select("key", F.posexplode_outer("lines").alias("line_no", "line"))
    return lines.filter(F.col("line").rlike(r"\S"))


def _find_candidate_lines(parsed: DataFrame, min_documents: int) -> DataFrame:
    """Return one location (key, line_no) for each distinct line that shares a chunk with others."""
    chunks = parsed.select(
        "key", "line_no", "shape", F.explode("stretches").alias("stretch")
    )
    shared_chunks = (
        chunks.groupBy("stretch")
        .agg(
            F.count("*").alias("lines"),
            (F.min("shape") != F.max("shape")).alias("varied"),
        )
        .filter(F.col("varied") & (F.col("lines") >= min_documents))
    )
    candidates = chunks.join(
        materialize(shared_chunks.select("stretch"), "stretches"),
        "stretch",
        "left_semi",
    )
    locations = candidates.groupBy("shape").agg(
        F.min(F.struct("key", "line_no")).alias("place")
    )
    return materialize(locations.select("place.*"), "similar-lines")


def _extract_templates(
    docs: DataFrame, locations: DataFrame, tree: TemplateTree
) -> DataFrame:
    """Return (shape, template), the masked-line and template hashes, for the given locations."""
    lines = _explode_lines(docs).join(
        broadcast_if_small(locations, locations.count()), ["key", "line_no"]
    )
    tokens = F.col("tokens")
    lines = materialize(
        lines.select(tokenize_and_mask(F.col("line")).alias("tokens")).distinct(),
        "tokens",
    )
    lines = lines.select(
        F.xxhash64(tokens).alias("shape"), tree.leaf(tokens).alias("leaf"), tokens
    )
    token_hashes = lines.select(
        "shape", "leaf", F.posexplode(tokens).alias("place", "token")
    ).select("shape", "place", F.xxhash64("leaf", "place", "token").alias("cell"))
    token_support = materialize(
        token_hashes.groupBy("cell").agg(F.count("*").alias("lines")), "token-support"
    )
    support_by_line = (
        token_hashes.join(token_support, "cell")
        .groupBy("shape")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "lines")))["lines"].alias(
                "supports"
            )
        )
    )
    # Baseline: the minimum support excluding the allowed fields. A field has at most half of it.
    baseline = F.sort_array("supports")[tree.allowed_fields(F.size("supports"))]
    template = let(
        baseline,
        lambda baseline: F.zip_with(
            tokens,
            "supports",
            lambda token, n: F.when(2 * n <= baseline, WILDCARD).otherwise(token),
        ),
    )
    templates = lines.join(support_by_line, "shape").withColumn(
        "template", F.xxhash64(template)
    )
    return materialize(templates.select("shape", "template"), "templates")


def line_templates(
    docs: DataFrame, tree: TemplateTree, min_documents: int
) -> DataFrame:
    """Return (key, line_no, template) for every non-blank line, where ``template`` is a hash."""
    tokens = F.col("tokens")
    parsed = _explode_lines(docs).withColumn("tokens", tokenize_and_mask(F.col("line")))
    parsed = parsed.select(
        "key",
        "line_no",
        F.xxhash64(tokens).alias("shape"),
        tree.stretches(tokens).alias("stretches"),
    )
    parsed = materialize(parsed, "parsed-lines")
    templates = _extract_templates(
        docs, _find_candidate_lines(parsed, min_documents), tree
    )
    template = F.coalesce("template", "shape").alias("template")
    joined = parsed.join(templates, "shape", "left")
    return materialize(joined.select("key", "line_no", template), "line-templates")


def drop_recurring_lines(
    docs: DataFrame,
    min_documents: int = 5,
    tree: TemplateTree = TemplateTree(),
    keep_first: bool = False,
) -> DataFrame:
    """Remove lines from ``text`` whose template appears in at least ``min_documents`` texts.

    Adds ``n_lines`` and ``n_dropped_lines``. Exact duplicates count once, so a frequently crawled
    article is not mistaken for boilerplate. With ``keep_first``, matching lines are kept in the
    text with the smallest ID, which preserves an article that has many near-duplicates.

    Lines are split on line feeds. Blank lines are kept, and retained lines are unchanged. No rows
    are dropped: a null text, or one with all its lines removed, becomes an empty string.
    """
    lines = line_templates(docs, tree, min_documents)
    recurring_templates = (
        lines.groupBy("template", "key.digest")
        .agg(F.min("key.doc_id").alias("doc_id"))
        .groupBy("template")
        .agg(
            F.count("*").alias("texts"),
            F.min(F.struct("doc_id", "digest")).alias("first"),
        )
        .filter(F.col("texts") >= min_documents)
    )
    lines_to_drop = lines.join(
        materialize(recurring_templates, "recurring-templates"), "template"
    )
    if keep_first:
        lines_to_drop = lines_to_drop.filter(
            F.col("key.digest") != F.col("first.digest")
        )
    findings = lines_to_drop.groupBy("key").agg(
        F.collect_set("line_no").alias("dropped")
    )

    def join_retained_lines(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "dropped"
        )
        return F.array_join(
            F.transform(retained_indices, lambda line_no: lines[line_no]), "\n"
        )

    def build_output_columns(text: Column) -> dict[str, Column]:
        lines = F.split(text, "\n")
        return {
            "text": F.when(F.col("dropped").isNull(), text).otherwise(
                let(lines, join_retained_lines)
            ),
            "n_lines": F.size(lines).cast("long"),
            "n_dropped_lines": F.zeroifnull(F.array_size("dropped")).cast("long"),
        }

    return apply_findings(
        docs, materialize(findings, "dropped-lines"), build_output_columns
    )
