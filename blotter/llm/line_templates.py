"""Remove boilerplate lines with a log-template parse tree, using only DataFrame functions.

The tree has a fixed depth (He et al. 2017). Tokens containing a digit are masked as `<*>`, and each
line is routed to a leaf by its token count and then its leading tokens. Within the leaf, remaining
variable fields are replaced with wildcards, so "Posted by Ann on 3 May" and "Posted by Bo on 17 May"
both become "Posted by <*> on <*> May".

A log parser works line by line, so its result depends on input order. This module uses voting
instead: a token is fixed if enough lines in the leaf have it at that position. Voting needs only
counts, so leaves can be any size, and only small ones are aggregated in a single task. A leaf can
hold many templates, so voting repeats on unassigned lines until none of them could form a template.

A "form" is a line after masking, and a "field" is a token at a given position within a leaf.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.cluster import Store, materialize, scratch_tables
from blotter.llm.bloom import BloomFilter
from blotter.llm.corpus import (
    DocumentDecisions,
    document_key,
    to_keyed_rows,
    intermediate_lookup_table,
)
from blotter.operators.joins import shuffle_join

WILDCARD = "<*>"

_TOKEN_WITH_DIGIT = r"(?<!\S)[^\s\d]*+\d\S*+"

_FORM_KEY = ["leaf", "form_id"]
_VOTER_COLUMNS = [*_FORM_KEY, "group", "n_tokens", "n_literals", "n_lines"]
_TEMPLATE_KEY = ["leaf", "template_id"]

# Position of a sentinel field shared by every line, so its vote count equals the group size.
_HEAD_COUNT = -1

# Groups that exceed either limit have their votes aggregated across multiple tasks.
_LINES_PER_TASK = 256
_TOKENS_PER_TASK = 2**18


@dataclass(frozen=True)
class TemplateTree:
    """Settings for parsing lines and deciding when a template is recurring.

    Lines share a leaf if their token counts and first `leading_tokens` tokens match. A token is
    common if at least `min_documents` voting lines have it at the same position. A line proposes
    its group's main template if it shares at least a `similarity` fraction of its tokens with a
    majority of those lines. Otherwise it proposes its most common tokens, up to that fraction. A
    template is recurring if it appears in at least `min_documents` documents.

    Masked tokens are ignored, so numeric rows with no words in common are not considered similar.

    Lines with more than `long_tokens` tokens rarely match by chance, so they use the lower
    `min_documents_long` threshold for both common tokens and recurring templates.
    """

    leading_tokens: int = 2
    similarity: float = 0.6
    min_documents: int = 5
    long_tokens: int = 50
    min_documents_long: int = 2

    def quorum(self, n_tokens: Column) -> Column:
        long_line_quorum = min(self.min_documents_long, self.min_documents)
        return F.when(n_tokens > self.long_tokens, long_line_quorum).otherwise(
            self.min_documents
        )

    def leaf(self, normalized_line: Column, n_tokens: Column) -> Column:
        prefix = F.substring_index(normalized_line, " ", self.leading_tokens)
        return F.xxhash64(n_tokens, _mask_digit_tokens(prefix))


class _VotingResult(NamedTuple):
    """Forms split by whether their proposed template reached the document threshold."""

    winners: DataFrame
    losers: DataFrame


def drop_recurring_lines(
    docs: DataFrame, tree: TemplateTree = TemplateTree(), keep_first: bool = False
) -> DataFrame:
    """Remove lines whose template recurs across documents from the `text` column.

    With `keep_first`, a template's lines are kept in the document with the smallest id (nulls
    first) and in its exact duplicates. Identical texts therefore stay identical, so document
    deduplication can still match them.

    Returns all input rows and columns, and sets `n_lines` (the original count) and `n_dropped`.
    Text is split on line feeds. Retained lines are unchanged, and blank lines are always retained.
    Null text stays null and has zero lines; text with every line removed becomes empty. Duplicate
    rows count as one document and get the same result. Very long texts and lines are processed in
    full. Empty input returns no rows.
    """
    recurring_lines = find_recurring_lines(docs, tree, with_text=False)
    if keep_first:
        recurring_lines = recurring_lines.filter(
            F.col("key.text_hash") != F.col("first_key.text_hash")
        )
    # Each collected list is bounded by its document's line count.
    lines_to_drop = recurring_lines.groupBy("key").agg(
        F.collect_list("line_no").alias("dropped")
    )
    joined = DocumentDecisions(lines_to_drop).join(to_keyed_rows(docs))
    split_docs = joined.select(
        "row", "dropped", F.split("row.text", "\n").alias("lines")
    )

    kept_indices = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    filtered_text = F.array_join(
        F.transform(kept_indices, lambda i: F.col("lines")[i]), "\n"
    )
    text = F.when(F.col("dropped").isNull(), F.col("row.text")).otherwise(filtered_text)
    row = F.col("row").withField("text", text)
    for count_col, array_col in (("n_lines", "lines"), ("n_dropped", "dropped")):
        row = row.withField(
            count_col, F.coalesce(F.array_size(array_col), F.lit(0)).cast("long")
        )
    return split_docs.select(row.alias("row")).select("row.*")


def find_recurring_lines(
    docs: DataFrame, tree: TemplateTree = TemplateTree(), with_text: bool = True
) -> DataFrame:
    """Return one row per line that matches a recurring template.

    The columns are the document `key`, the zero-based `line_no`, `n_documents` (how many documents
    contain the template) and `first_key` (their smallest key). `with_text` adds the `template` text.

    A form that is the only one in its leaf would win every vote, so it skips voting. Only the text
    of the remaining forms is shuffled, and all later steps operate on hashes.
    """
    with scratch_tables(docs.sparkSession) as store:
        lines = store(_find_candidate_lines(docs, tree)).withColumn(
            "group", F.col("leaf")
        )
        has_multiple_forms = (F.min("form_id") < F.max("form_id")).alias("has_rivals")
        leaves = lines.groupBy("group").agg(has_multiple_forms, _is_large_group())
        multi_form_leaves = materialize(leaves.filter("has_rivals"))
        leaf_filter = BloomFilter.of_keys(
            multi_form_leaves.select("group"), multi_form_leaves.count(), 0.01
        )
        needs_voting = leaf_filter.might_contain(F.col("group"))
        voting_lines = lines.filter(needs_voting)
        single_form_lines = lines.filter(~needs_voting & F.col("has_literal"))
        single_form_lines = single_form_lines.withColumn("template_id", F.col("leaf"))
        assignments = _assign_templates(voting_lines, multi_form_leaves, tree, store)

        line_cols = ["key", "line_no", "leaf", "n_tokens"]
        template_lookup = intermediate_lookup_table(
            assignments.drop("fixed"), *_FORM_KEY
        )
        assigned = template_lookup.join(
            voting_lines.select(*line_cols, "form_id"), "inner"
        ).drop("form_id")
        parsed = materialize(
            assigned.unionByName(
                single_form_lines.select(*line_cols, "template_id")
            ).distinct()
        )
        recurring_templates = (
            parsed.select(*_TEMPLATE_KEY, "n_tokens", "key")
            .distinct()
            .groupBy(*_TEMPLATE_KEY, "n_tokens")
            .agg(F.count("*").alias("n_documents"), F.min("key").alias("first_key"))
            .filter(F.col("n_documents") >= tree.quorum(F.col("n_tokens")))
            .drop("n_tokens")
        )
        if with_text:
            template_texts = _build_template_texts(
                voting_lines, assignments, single_form_lines
            )
            recurring_templates = shuffle_join(
                recurring_templates, template_texts, _TEMPLATE_KEY
            )
        recurring_lines = intermediate_lookup_table(
            recurring_templates, *_TEMPLATE_KEY
        ).join(parsed, "inner")
    text_cols = ["template"] if with_text else []
    return recurring_lines.select(
        "key", "line_no", *text_cols, "n_documents", "first_key"
    )


def _find_candidate_lines(docs: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return the masked `form` of each line whose leaf may be large enough for a recurring template.

    Most prose lines are the only line in their leaf. A Bloom filter of the frequent leaves drops
    them during the scan, and the few false positives are later found to have no fixed tokens.
    """
    line, n_tokens = F.col("line"), F.col("n_tokens")
    n_spaces = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" ")))
    lines = (
        docs.select(document_key().alias("key"), "text")
        .select("key", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
        .withColumn("line", _normalize_whitespace(line))
        .withColumn("n_tokens", n_spaces + 1)
        # Use a generator so Spark doesn't re-parse the line for every reference to `leaf`.
        .withColumn(
            "leaf", F.explode(F.when(line != "", F.array(tree.leaf(line, n_tokens))))
        )
    )
    leaf_counts = lines.groupBy("leaf", tree.quorum(n_tokens).alias("quorum")).count()
    frequent_leaves = materialize(
        leaf_counts.filter(F.col("count") >= F.col("quorum")).select("leaf")
    )
    leaf_filter = BloomFilter.of_keys(frequent_leaves, frequent_leaves.count(), 0.002)
    all_masked = F.rtrim(F.repeat(F.lit(f"{WILDCARD} "), n_tokens))
    return (
        lines.filter(leaf_filter.might_contain(F.col("leaf")))
        .select(
            "key", "line_no", "leaf", n_tokens, _mask_digit_tokens(line).alias("form")
        )
        .withColumn("form_id", F.xxhash64("form"))
        .withColumn("has_literal", F.col("form") != all_masked)
    )


def _normalize_whitespace(line: Column) -> Column:
    """Collapse whitespace to single spaces and trim the line.

    Few lines need the regex, and checking for substrings first is much faster than always running it.
    """
    needs_regex = reduce(operator.or_, map(line.contains, ["  ", *"\t\v\f\r"]))
    return F.trim(
        F.when(needs_regex, F.regexp_replace(line, r"\s+", " ")).otherwise(line)
    )


def _assign_templates(
    lines: DataFrame, leaves: DataFrame, tree: TemplateTree, store: Store
) -> DataFrame:
    """Return the `template_id` and proposed `fixed` positions of each form with a recurring template.

    `fixed` is null for forms that were matched to another form's template after voting.
    """
    form_docs = lines.select(*_FORM_KEY, "key")
    rounds = [
        _run_voting_round(_count_votes(lines, leaves, tree), form_docs, tree, 0, store)
    ]
    # Only forms whose proposal was rejected can take part in later rounds.
    rejected = rounds[0].losers
    form_docs = materialize(
        intermediate_lookup_table(rejected.select(*_FORM_KEY), *_FORM_KEY).join(
            form_docs, "left_semi"
        )
    )
    while not (remaining := _regroup_unassigned_forms(rounds[-1], store)).isEmpty():
        vote_counts = _count_votes(
            remaining, remaining.groupBy("group").agg(_is_large_group()), tree
        )
        rounds.append(
            _run_voting_round(vote_counts, form_docs, tree, len(rounds), store)
        )
    assigned = reduce(DataFrame.unionByName, [result.winners for result in rounds])
    unassigned = shuffle_join(
        rejected.select(*_FORM_KEY, "common"), assigned, _FORM_KEY, "left_anti"
    )
    fallback_matches = _match_unassigned_forms(store(unassigned), assigned)
    accepted_proposals = assigned.select(*_FORM_KEY, "template_id", "fixed")
    return accepted_proposals.unionByName(fallback_matches, allowMissingColumns=True)


def _build_template_texts(
    voting_lines: DataFrame, assignments: DataFrame, single_form_lines: DataFrame
) -> DataFrame:
    """Build each `template` string by picking the proposal with the most wildcards."""
    variable_positions = F.array_except(
        F.sequence(F.lit(0), F.size("tokens") - 1), "fixed"
    )
    parts = F.concat(
        F.transform("fixed", lambda pos: _positioned_token(pos, F.col("tokens")[pos])),
        F.transform(
            variable_positions, lambda pos: _positioned_token(pos, F.lit(WILDCARD))
        ),
    )
    forms = voting_lines.select(*_FORM_KEY, "form").distinct()
    proposals = (
        shuffle_join(forms, assignments.filter(F.col("fixed").isNotNull()), _FORM_KEY)
        .withColumn("tokens", F.split("form", " "))
        .select(
            *_TEMPLATE_KEY,
            F.array_join(F.sort_array(parts)["token"], " ").alias("template"),
        )
    )
    n_wildcards = F.regexp_count("template", F.lit(r"<\*>"))
    most_general = F.max(F.struct(n_wildcards, "template"))["template"].alias(
        "template"
    )
    candidates = proposals.union(single_form_lines.select(*_TEMPLATE_KEY, "form"))
    return candidates.groupBy(*_TEMPLATE_KEY).agg(most_general)


def _run_voting_round(
    vote_counts: DataFrame,
    form_docs: DataFrame,
    tree: TemplateTree,
    round_index: int,
    store: Store,
) -> _VotingResult:
    """Propose a template for each form and accept those proposed by enough documents."""
    proposals = store(_propose_templates(vote_counts, tree, round_index))
    proposal_lookup = intermediate_lookup_table(
        proposals.select(*_FORM_KEY, "template_id", "n_tokens"), *_FORM_KEY
    )
    rejected = (
        proposal_lookup.join(form_docs, "inner")
        .groupBy("template_id", "n_tokens")
        .agg(F.count_distinct("key").alias("n_documents"))
        .filter(F.col("n_documents") < tree.quorum(F.col("n_tokens")))
    )
    rejected = intermediate_lookup_table(rejected.select("template_id"), "template_id")
    # A first-round main template needs no core: any form containing one already proposed that template.
    core = F.when((F.col("turn") > 0) | ~F.col("is_main"), F.col("core")).alias("core")
    winner_projection = proposals.select(
        *_FORM_KEY, "group", "template_id", "fixed", "weakest.field", core
    )
    loser_projection = proposals.select(
        *_VOTER_COLUMNS, "template_id", "common", "most"
    )
    winners = rejected.join(winner_projection, "left_anti")
    losers = rejected.join(loser_projection, "left_semi")
    return _VotingResult(store(winners), store(losers))


def _propose_templates(
    vote_counts: DataFrame, tree: TemplateTree, round_index: int
) -> DataFrame:
    """Add `template_id` and `fixed` positions to each form with enough common fields in its `group`.

    `common` lists those fields by descending vote count, and `core` holds as many of the top ones
    as a template requires. Selecting by rank keeps the values of a variable field out of the
    template, however many votes they get.
    """
    min_similarity = F.lit(tree.similarity).cast("decimal(18, 17)")
    n_required = F.ceil(F.col("n_literals") * min_similarity).cast("int")
    majority_fields = F.filter(
        "common", lambda field: -2 * field["rank"] > F.col("most")
    )
    core_with_ties = F.filter(
        "common", lambda field: field["rank"] <= F.col("weakest.rank")
    )
    is_main = F.col("is_main")
    return (
        vote_counts.withColumn("needed", F.greatest(n_required, F.lit(1)))
        .filter(F.size("common") >= F.col("needed"))
        .withColumn("is_main", F.size(majority_fields) >= F.col("needed"))
        .withColumn("weakest", F.element_at("common", F.col("needed")))
        .withColumn("core", F.sort_array(F.slice("common.field", 1, F.col("needed"))))
        .withColumn(
            "fixed", F.when(is_main, majority_fields).otherwise(core_with_ties)["pos"]
        )
        .withColumn("turn", F.lit(round_index))
        .withColumn(
            "template_id",
            F.when(is_main, F.xxhash64("group", "turn")).otherwise(F.xxhash64("core")),
        )
    )


def _is_large_group() -> Column:
    """Return an aggregate expression that flags groups too large to count in a single task."""
    is_large = (F.count("*") > _LINES_PER_TASK) | (F.sum("n_tokens") > _TOKENS_PER_TASK)
    return is_large.alias("is_large")


def _count_votes(voters: DataFrame, groups: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return each form's `common` fields by descending votes in its group, and the maximum as `most`.

    Small groups are counted within a single partition to avoid shuffling their exploded tokens.
    """
    is_common = F.col("votes") >= tree.quorum(F.col("n_tokens"))
    field = F.struct((-F.col("votes")).alias("rank"), "pos", "field")
    ranked_fields = F.sort_array(
        F.collect_list(F.when(F.col("pos") != _HEAD_COUNT, field))
    )
    agg_exprs = ranked_fields.alias("common"), F.max("votes").alias("most")

    large_groups = intermediate_lookup_table(
        groups.filter("is_large").select("group"), "group"
    )
    small_group_counts = (
        _explode_fields(large_groups.join(voters, "left_anti").repartition("group"))
        .withColumn(
            "votes", F.sum("n_lines").over(Window.partitionBy("field", "group"))
        )
        .filter(is_common)
        .groupBy(*_VOTER_COLUMNS)
        .agg(*agg_exprs)
    )
    if not large_groups.size:
        return small_group_counts
    fields = _explode_fields(large_groups.join(voters, "inner")).withColumn(
        "ballot", F.xxhash64("group", "field")
    )
    votes = fields.groupBy("ballot", "n_tokens").agg(F.sum("n_lines").alias("votes"))
    vote_lookup = intermediate_lookup_table(
        votes.filter(is_common).drop("n_tokens"), "ballot"
    )
    return small_group_counts.unionByName(
        vote_lookup.join(fields, "inner").groupBy(*_VOTER_COLUMNS).agg(*agg_exprs)
    )


def _explode_fields(voters: DataFrame) -> DataFrame:
    """Explode each form to one row per literal token, or per common field after the first round."""
    if "common" in voters.columns:
        sentinel = F.expr(f"struct(0L AS rank, {_HEAD_COUNT} AS pos, 0L AS field)")
        return voters.select(
            *_VOTER_COLUMNS, F.inline(F.array_append("common", sentinel))
        ).drop("rank")
    return (
        voters.groupBy("group", *_FORM_KEY, "n_tokens", "form")
        .agg(F.count_distinct("key", "line_no").alias("n_lines"))
        .withColumn(
            "n_literals", F.size(F.array_remove(F.split("form", " "), WILDCARD))
        )
        .select(
            *_VOTER_COLUMNS, F.posexplode(F.split(F.concat(F.lit(" "), "form"), " "))
        )
        .filter(F.col("col") != WILDCARD)
        .withColumn("pos", F.col("pos") + _HEAD_COUNT)
        .select(*_VOTER_COLUMNS, "pos", F.xxhash64("leaf", "pos", "col").alias("field"))
    )


def _regroup_unassigned_forms(round_result: _VotingResult, store: Store) -> DataFrame:
    """Return the forms left unassigned by a voting round, regrouped for the next round.

    A group that accepted a template votes again without that template's lines. A group that
    accepted none is split by each line's rarest common field, which separates templates whose
    variable fields share values. Every group shrinks in both cases, so voting always terminates.
    """
    unassigned = round_result.losers
    if unassigned.isEmpty():
        return unassigned
    groups_with_winner = shuffle_join(
        *[forms.select("group").distinct() for forms in round_result], ["group"]
    )
    has_winner = F.col("won").isNotNull()
    rarest = F.element_at("common", -1)
    next_group = F.when(has_winner, F.col("group")).otherwise(
        F.xxhash64("group", rarest["field"])
    )
    return store(
        intermediate_lookup_table(
            groups_with_winner.withColumn("won", F.lit(True)), "group"
        )
        .join(unassigned)
        .filter(has_winner | (-rarest["rank"] < F.col("most")))
        .withColumn("group", next_group)
        .select(*_VOTER_COLUMNS, "common")
    )


def _match_unassigned_forms(unassigned: DataFrame, assigned: DataFrame) -> DataFrame:
    """Return a `template_id` for each unassigned form containing the full core of an assigned form.

    These forms proposed a different template because one of their values is common in another one.
    """
    cores = (
        assigned.filter(F.col("core").isNotNull())
        .groupBy("core")
        .agg(F.min("field").alias("field"), F.min("template_id").alias("template_id"))
    )
    unassigned = unassigned.select(*_FORM_KEY, F.col("common.field").alias("fields"))
    fields = unassigned.select(*_FORM_KEY, F.explode("fields").alias("field"))
    return (
        shuffle_join(
            intermediate_lookup_table(cores, "field").join(fields, "inner"),
            unassigned,
            _FORM_KEY,
        )
        .filter(F.size(F.array_except("core", "fields")) == 0)
        .groupBy(*_FORM_KEY)
        .agg(F.min("template_id").alias("template_id"))
    )


def _positioned_token(pos: Column, token: Column) -> Column:
    return F.struct(pos.alias("pos"), token.alias("token"))


def _mask_digit_tokens(text: Column) -> Column:
    return F.regexp_replace(text, _TOKEN_WITH_DIGIT, WILDCARD)
