"""Quarantine rows that failed validation and record a count of each problem."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from spendrisk.operators.validation import count_problems
from spendrisk.sources.versions import new_version, write_parquet


def quarantine(
    validated: DataFrame, problems: Collection[str], n_input_rows: int, output: str
) -> DataFrame:
    """Publish the tables `rows` and `problem_counts`, and return the flagged rows.

    Nothing is committed unless the clean and flagged row counts add up to `n_input_rows`.
    """
    observation = Observation()
    observed = validated.observe(
        observation, F.expr("count_if(size(problems) = 0) AS clean")
    )
    with new_version(validated.sparkSession, output) as version:
        flagged = write_parquet(
            observed.filter("size(problems) > 0"), f"{version.folder}/rows"
        )
        count_problems(flagged, problems).write.parquet(
            f"{version.folder}/problem_counts"
        )
        n_clean = observation.get["clean"]
        n_flagged = flagged.count()
        if n_clean + n_flagged != n_input_rows:
            raise RuntimeError(
                f"{n_clean} clean and {n_flagged} flagged rows of {n_input_rows}"
            )
        version.manifest.update(clean_rows=n_clean, flagged_rows=n_flagged)
    return flagged
