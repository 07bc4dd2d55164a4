"""Boilerplate line removal using templates mined with a fixed-depth parse tree.

As in the Drain log parser (He et al., 2017), tokens containing a digit are masked first, giving
the line's normalized `form`. Lines are then assigned to leaves by token count and leading tokens.
Within a leaf, tokens that are rare at their position also become wildcards, provided enough of the
line stays fixed. Support is counted over all lines at once, so the result does not depend on input
order. The implementation uses only Spark SQL functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.llm.documents import (
    WHITESPACE_CLASS,
    doc_key,
    bind_once,
    evaluate_once,
    sanitized_text,
)
from flowtally.operators.skew import join_skewed
from flowtally.sources.scratch import materialize, materialized

WILDCARD = "<*>"

# Anchored at word starts and possessive (no backtracking), so long words match in linear time.
_WORD_WITH_DIGIT = r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*+"


@dataclass(frozen=True)
class TemplateTree:
    """Parse tree settings and the threshold for recurring templates."""

    # Number of leading tokens used to assign a line to a leaf.
    depth: int = 3
    # Percentage of a line's tokens that must stay fixed for the rest to become wildcards.
    min_fixed_percent: int = 70
    # Minimum document frequency of a template. Rows with the same id and text count once.
    min_documents: int = 2

    def __post_init__(self):
        if (
            self.depth < 1
            or not 0 < self.min_fixed_percent <= 100
            or self.min_documents < 2
        ):
            raise ValueError(f"not a usable tree: {self}")


def drop_recurring_lines(
    docs: DataFrame, tree: TemplateTree = TemplateTree(), keep_first: bool = True
) -> DataFrame:
    """Remove lines that match a recurring template.

    Returns `doc_id`, `n_lines`, `dropped_lines` (0-based line numbers) and the remaining `text` for
    each row. Lines are split on LF; empty or null texts have no lines, and blank lines are always
    kept. With `keep_first`, each template's lines are kept in the document with the smallest
    non-null `doc_id`, so the content stays in the corpus. Duplicate rows get the same result.
    """
    lines_to_drop = _find_lines_to_drop(docs, tree, keep_first)
    texts = docs.select(doc_key(), sanitized_text()).join(
        lines_to_drop, "doc_key", "left"
    )
    all_lines = F.when(F.col("text") != "", F.split("text", "\n")).otherwise(F.array())
    split_docs = texts.select(
        "doc_key.doc_id",
        evaluate_once(
            all_lines.alias("lines"),
            F.coalesce("places", F.array()).alias("dropped_lines"),
        ),
    )
    kept_indices = F.array_except(F.transform("lines", lambda _, i: i), "dropped_lines")
    return split_docs.select(
        "doc_id",
        F.size("lines").cast("bigint").alias("n_lines"),
        "dropped_lines",
        F.array_join(
            F.transform(kept_indices, lambda i: F.col("lines")[i]), "\n"
        ).alias("text"),
    )


def recurring_templates(
    docs: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Return each recurring `template` with its `n_documents`, `n_lines` and `first_doc_id`."""
    lines = _find_candidate_lines(docs, tree)
    form_templates = _templates(docs, lines, tree)
    template_texts = form_templates.select("template_id", "template").distinct()
    recurring = _find_recurring_templates(
        _with_template_id(lines, form_templates), tree
    )
    return template_texts.join(recurring, "template_id").drop("template_id")


def _find_lines_to_drop(
    docs: DataFrame, tree: TemplateTree, keep_first: bool
) -> DataFrame:
    lines = _find_candidate_lines(docs, tree)
    # If a leaf has a single form, that form is the template and token comparison can be skipped.
    uniform = lines.where("NOT is_mixed").selectExpr(
        "doc_key", "line_no", "form_id AS template_id"
    )
    mixed = lines.where("is_mixed")
    templated = uniform.union(_with_template_id(mixed, _templates(docs, mixed, tree)))
    with materialized(templated) as stored:
        to_drop = join_skewed(
            stored, _find_recurring_templates(stored, tree), "template_id", "n_lines"
        )
        if keep_first:
            to_drop = to_drop.where("(doc_key.doc_id = first_doc_id) IS NOT TRUE")
        line_numbers = F.sort_array(F.collect_set("line_no")).alias("places")
        return materialize(to_drop.groupBy("doc_key").agg(line_numbers))


def _with_template_id(lines: DataFrame, form_templates: DataFrame) -> DataFrame:
    line_keys = lines.select("doc_key", "line_no", "form_id")
    joined = join_skewed(
        line_keys, form_templates.drop("template"), "form_id", "n_copies"
    )
    return joined.select("doc_key", "line_no", "template_id")


def _find_recurring_templates(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    template_stats = lines.groupBy("template_id").agg(
        F.count_distinct("doc_key").alias("n_documents"),
        F.count("*").alias("n_lines"),
        F.min("doc_key.doc_id").alias("first_doc_id"),
    )
    return template_stats.where(F.col("n_documents") >= tree.min_documents)


def _find_candidate_lines(docs: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return the lines, without text, whose `leaf` is large enough for a recurring template.

    `is_mixed` flags leaves with more than one distinct form.
    """
    form = F.col("form")
    n_spaces = F.octet_length(form) - F.octet_length(F.replace(form, F.lit(" ")))
    leaf = F.xxhash64(n_spaces, F.substring_index(form, " ", tree.depth)).alias("leaf")
    lines_with_leaf = (
        docs.select(
            evaluate_once(doc_key(), F.split(sanitized_text(), "\n").alias("lines"))
        )
        .select("doc_key", F.posexplode("lines").alias("line_no", "line"))
        .select("doc_key", "line_no", evaluate_once(_normalize_line(F.col("line"))))
        .where(form != "")
        .select("doc_key", "line_no", leaf, _md5_digest("form").alias("form_id"))
    )
    with materialized(lines_with_leaf) as lines:
        form_hash = F.xxhash64("form_id")
        leaf_stats = lines.groupBy("leaf").agg(
            F.count("*").alias("n_lines"),
            (F.min(form_hash) != F.max(form_hash)).alias("is_mixed"),
        )
        candidate_leaves = leaf_stats.where(F.col("n_lines") >= tree.min_documents)
        return materialize(
            join_skewed(lines, candidate_leaves, "leaf", "n_lines").drop("n_lines")
        )


def _normalize_line(line: Column) -> Column:
    """Normalize whitespace and replace each token containing a digit with a wildcard."""
    collapsed = F.regexp_replace(line, f"[{WHITESPACE_CLASS}]+", " ")
    masked = F.regexp_replace(collapsed, _WORD_WITH_DIGIT, WILDCARD)
    is_normalized = ~line.contains("  ") & ~line.rlike(r"[0-9\x09-\x0D]")
    return F.trim(F.when(is_normalized, line).otherwise(masked)).alias("form")


def _templates(docs: DataFrame, lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return `n_copies`, `template` and `template_id` for each `form_id`.

    `lines` must include every line of each leaf it covers.
    """
    with materialized(_load_distinct_forms(docs, lines)) as forms:
        form_templates = forms.join(
            _count_token_support(forms), "form_id", "left"
        ).select(
            "form_id",
            "n_copies",
            evaluate_once(_derive_template(tree).alias("template")),
        )
        return materialize(
            form_templates.withColumn("template_id", _md5_digest("template"))
        )


def _load_distinct_forms(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Load the text of each distinct `form` in `lines` from one document that contains it."""

    def with_line(sample: Column) -> Column:
        return sample.withField("line", F.col("lines")[sample["line_no"]])

    samples = lines.groupBy("form_id", "leaf").agg(
        F.count("*").alias("n_copies"),
        F.min(F.struct("doc_key", "line_no")).alias("first"),
    )
    sample = F.struct("form_id", "leaf", "n_copies", "first.line_no")
    samples_by_doc = samples.groupBy("first.doc_key").agg(
        F.collect_list(sample).alias("samples")
    )
    return (
        docs.select(doc_key(), sanitized_text())
        .join(materialize(samples_by_doc), "doc_key")
        .select("samples", evaluate_once(F.split("text", "\n").alias("lines")))
        .select(F.inline(F.transform("samples", with_line)))
        .select("form_id", "leaf", "n_copies", _normalize_line(F.col("line")))
        .distinct()
    )


def _count_token_support(forms: DataFrame) -> DataFrame:
    """Return each form's token positions shared by other forms in its leaf, with support counts."""
    tokens = forms.selectExpr(
        "form_id", "leaf", "posexplode(split(form, ' ')) AS (at, token)"
    )
    fields = tokens.select(
        "form_id", "at", F.xxhash64("leaf", "at", "token").alias("field")
    )
    shared_fields = (
        fields.groupBy("field").agg(F.count("*").alias("support")).where("support > 1")
    )
    sorted_votes = F.sort_array(F.collect_list(F.struct("support", "at")), asc=False)
    fields_with_support = join_skewed(fields, shared_fields, "field", "support")
    return fields_with_support.groupBy("form_id").agg(sorted_votes.alias("votes"))


def _derive_template(tree: TemplateTree) -> Column:
    """Build a form's template by masking tokens with at most half the baseline support.

    The baseline is the lowest support among the form's best-supported `min_fixed_percent` of
    tokens. If fewer tokens than that are shared with other forms, the form is its own template.
    """

    def mask_rare_tokens(tokens: Column) -> Column:
        n_fixed = F.ceil(
            F.size(tokens).cast("bigint") * tree.min_fixed_percent / 100
        ).cast("int")
        baseline = F.get("votes", n_fixed - 1)["support"]
        fixed = F.filter("votes", lambda vote: 2 * vote["support"] > baseline)["at"]
        variable = F.array_except(F.transform(tokens, lambda _, pos: pos), fixed)
        fields = F.concat(
            F.transform(
                fixed, lambda pos: F.struct(pos.alias("at"), tokens[pos].alias("token"))
            ),
            F.transform(variable, lambda pos: F.struct(pos.alias("at"), wildcard)),
        )
        return F.when(
            baseline.isNotNull(), F.array_join(F.sort_array(fields)["token"], " ")
        )

    wildcard = F.lit(WILDCARD).alias("token")
    return F.coalesce(bind_once(F.split("form", " "), mask_rare_tokens), "form")


def _md5_digest(col_name: str) -> Column:
    return F.unhex(F.md5(col_name))
