"""Validate requested run configurations against the data and sample their initial centres.

``scores`` is the output of ``language_scores``. It is independent of spread, so all runs share it.
``supply`` holds its per-language row counts, as returned by ``rows_per_language``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from threadlens.config import DEFAULT_SEED, MIN_STRATIFIED_SPREAD
from threadlens.operators.gates import require_no_rows
from threadlens.operators.joins import lookup_join
from threadlens.operators.sampling import sample_rows
from threadlens.runtime import cut_lineage


def validate_runs(runs: DataFrame, supply: Sequence[int]) -> DataFrame:
    """Validate each run and record its status in ``verdict``.

    Also adds the ``seeding`` strategy and the ``needed`` and ``available`` point counts.
    """
    is_uniform = f"spread < {MIN_STRATIFIED_SPREAD}"
    error_expr = f"""
        CASE WHEN spread <= 0 THEN 'bad_spread'
             WHEN k <= 0 OR k % {len(supply)} != 0 THEN 'bad_k' END"""
    runs_with_counts = runs.selectExpr(
        "*",
        f"if({is_uniform}, 'uniform', 'stratified') AS seeding",
        f"if({error_expr} IS NULL, if({is_uniform}, k, k div {len(supply)}), NULL) AS needed",
        f"if({error_expr} IS NULL, if({is_uniform}, {sum(supply)}L, {min(supply)}L), NULL) AS available",
    )
    status_expr = (
        f"coalesce({error_expr}, if(available < needed, 'too_few_points', 'ok'))"
    )
    return runs_with_counts.selectExpr("*", f"{status_expr} AS verdict")


def seed_runs(
    validated_runs: DataFrame,
    scores: DataFrame,
    supply: Sequence[int],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample exactly ``k`` initial centres for every run whose ``verdict`` is 'ok'.

    Runs share one sample per seeding strategy. Each run takes the first ``needed`` rows, which
    are the same rows that ``seed_centres`` would sample for that run alone.
    """
    valid_runs = validated_runs.filter("verdict = 'ok'")
    sample_sizes = dict(valid_runs.groupBy("seeding").max("needed").collect())
    uniform_df = sample_rows(
        scores, sample_sizes.get("uniform", 0), seed, [sum(supply)]
    )
    stratified_df = sample_rows(
        scores, sample_sizes.get("stratified", 0), seed, supply, "lang_index"
    )
    samples_df = uniform_df.selectExpr("*", "'uniform' AS seeding").union(
        stratified_df.selectExpr("*", "'stratified' AS seeding")
    )
    # Adding the bit length to the join key limits fan-out to twice the rows that a run needs.
    keyed_runs = valid_runs.selectExpr(
        "*", "explode(sequence(1, length(bin(needed)))) AS digits"
    )
    keyed_samples = samples_df.selectExpr("*", "length(bin(draw_no)) AS digits")
    centres_df = cut_lineage(
        lookup_join(keyed_samples, keyed_runs, ["seeding", "digits"])
        .filter("draw_no <= needed")
        .selectExpr(
            "run_name",
            "if(seeding = 'uniform', 0, lang_index * needed) + draw_no - 1 AS cluster_id",
            "seeding",
            "question_id",
            "lang_index * spread AS cx",
            "high_score AS cy",
        )
    )
    counts_df = valid_runs.join(
        centres_df.groupBy("run_name").count(), "run_name", "left"
    )
    require_no_rows(
        counts_df.filter("NOT count <=> k"), "run without exactly k starting centres"
    )
    return centres_df
