"""Resumable ALS training that runs until the loss converges."""

from dataclasses import replace

from pyspark.sql import DataFrame

from larkwood.operators.recommender.factors import Factors
from larkwood.operators.recommender.least_squares import AlsIteration, total_loss
from larkwood.operators.recommender.settings import UNTUNED, AlsSettings
from larkwood.operators.relational.lookup import Lookup
from larkwood.sources.literals import create_dataframe
from larkwood.sources.progress import Progress
from larkwood.sources.stored import VersionedTable

_DEFAULT_CONVERGENCE_SETTINGS = replace(UNTUNED, iterations=20)


def train_to_convergence(
    play_counts: DataFrame,
    output: str,
    settings: AlsSettings = _DEFAULT_CONVERGENCE_SETTINGS,
    tolerance: float = 0.01,
) -> DataFrame:
    """Run ALS until the relative loss improvement is below `tolerance`, up to the iteration limit.

    Each iteration checkpoints its factors under `output/progress` and then records its loss, so a
    rerun resumes from the last recorded iteration. The final factors are written to
    `output/factors` in double precision. Returns `iteration`, `loss` and `is_last`.
    """
    spark = play_counts.sparkSession
    als = AlsIteration(play_counts)
    # Exclude the iteration limit from the fingerprint so that raising it extends an earlier run.
    progress = Progress(
        f"{output}/progress", als.pairs, replace(settings, iterations=1)
    )

    def get_factor_table(side: str, iteration: int) -> VersionedTable:
        return VersionedTable(spark, f"{progress.folder}/iteration-{iteration}/{side}")

    def run_iteration(iteration: int) -> dict:
        previous_table = get_factor_table("users", iteration - 1)
        initial_users = (
            Lookup(previous_table.read())
            if iteration > 1
            else als.random_users(settings)
        )
        artist_factors = get_factor_table("artists", iteration).replace(
            als.for_artists.solve(initial_users, settings)
        )
        solved_users = als.for_users.solve(Lookup(artist_factors), settings)
        user_factors = get_factor_table("users", iteration).replace(solved_users)
        return progress.record(
            f"iteration-{iteration}", {"loss": total_loss(user_factors, artist_factors)}
        )

    losses = []
    while len(losses) < settings.iterations and not _has_converged(losses, tolerance):
        iteration = len(losses) + 1
        metrics = progress.get(f"iteration-{iteration}") or run_iteration(iteration)
        losses.append(metrics["loss"])

    last_iter = len(losses)
    final_factors = Factors(
        get_factor_table("users", last_iter).read(),
        get_factor_table("artists", last_iter).read(),
    )
    final_factors.save(f"{output}/factors")
    history = (
        (iteration, loss, iteration == last_iter)
        for iteration, loss in enumerate(losses, start=1)
    )
    return create_dataframe(
        spark, history, "iteration int, loss double, is_last boolean"
    )


def _has_converged(losses: list[float], tolerance: float) -> bool:
    if len(losses) < 2:
        return False
    previous_loss, current_loss = losses[-2:]
    return (
        current_loss >= previous_loss
        or previous_loss - current_loss < tolerance * previous_loss
    )
