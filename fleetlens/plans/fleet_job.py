"""The fleet job: the vehicles' trip logs to working shifts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetlens.operators import fleet
from fleetlens.plans.batch_job import run_concurrently
from fleetlens.sources.sinks import write_parquet

# Names of the stored outputs below the job's output folder.
SHIFTS = "shifts"
SET_ASIDE = "set_aside"


def run_fleet(trips: DataFrame, output_dir: str, pause_minutes: int = 180) -> DataFrame:
    """Stores the working shifts of all vehicles, and the unusable log rows with a reason; returns the stored shifts.

    Both outputs are Parquet tables below ``output_dir`` and replace those of an earlier run.
    """
    run_concurrently([
        lambda: write_parquet(fleet.working_shifts(trips, pause_minutes), f"{output_dir}/{SHIFTS}"),
        lambda: write_parquet(fleet.unusable_trips(trips), f"{output_dir}/{SET_ASIDE}"),
    ])
    return trips.sparkSession.read.parquet(f"{output_dir}/{SHIFTS}")
