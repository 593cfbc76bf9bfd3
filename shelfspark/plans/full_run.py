"""The end-to-end pipeline from logs to charts, which can be run stage by stage and resumed.

Each stage after the first reads only the previous stage's output. ``_progress.json`` in the output
folder records the completed stages and their parameters. Before writing, a stage removes itself and
all downstream stages from that file, so stale tables are never treated as current.
"""

import json
import logging
from dataclasses import asdict

from pyspark.sql import DataFrame

from shelfspark.plans import stages
from shelfspark.settings import DEFAULTS, Settings
from shelfspark.sources.exports import OutputFolder
from shelfspark.sources.filesystem import Location
from shelfspark.sources.logs import read_logs

log = logging.getLogger(__name__)

# Stages in execution order, each with the output tables required for it to count as complete.
_TABLES_BY_STAGE = {
    "parse": (stages.RAW_LINES,),
    "clean": (stages.CLEAN_LINES, stages.CLEANING_COUNTS),
    "features": (stages.PRODUCTS,),
    "cluster": (stages.CLUSTERED_PRODUCTS, stages.PROFILES, stages.K_SCORES),
    "report": (f"{stages.CHARTS}/cluster_sizes",),
}
STAGES = tuple(_TABLES_BY_STAGE)


class PipelineRun:
    """A resumable segmentation run backed by an output folder.

    Args:
        logs: The log folder or log table. Only the parse stage needs it.
        output: The folder that the stages write their tables to.
        settings: The year and the clustering parameters.
    """

    def __init__(
        self, logs: str | None, output: OutputFolder, settings: Settings = DEFAULTS
    ) -> None:
        self.logs = Location(output.spark, logs).qualified() if logs else None
        self.output = output
        self.settings = settings
        self._progress = output.root / "_progress.json"

    def start(self, stop_after: str = STAGES[-1]) -> None:
        """Run the pipeline from the first stage, overwriting existing output."""
        for stage in STAGES[: STAGES.index(stop_after) + 1]:
            self.run_stage(stage)

    def resume(self, stop_after: str = STAGES[-1]) -> None:
        """Resume the pipeline from the first incomplete stage."""
        for stage in STAGES[len(self.finished_stages()) : STAGES.index(stop_after) + 1]:
            self.run_stage(stage)

    def finished_stages(self) -> list[str]:
        """Return the leading stages that completed with these parameters and still have output."""
        progress, finished = self._recorded(), []
        for stage in STAGES:
            is_current = progress.get(stage) == self._parameters(stage)
            if not is_current or not all(
                map(self.output.is_complete, _TABLES_BY_STAGE[stage])
            ):
                break
            finished.append(stage)
        return finished

    def run_stage(self, stage: str, input_df: DataFrame | None = None) -> None:
        """Run one stage on ``input_df``, defaulting to the previous stage's output table.

        Raises:
            FileNotFoundError: If that table is missing, incomplete or stale.
        """
        log.info("Starting the %s stage.", stage)
        upstream_stages = STAGES[: STAGES.index(stage)]
        df = self._stored_input(upstream_stages) if input_df is None else input_df
        progress = {
            name: value
            for name, value in self._recorded().items()
            if name in upstream_stages
        }
        self._progress.write_json(progress)

        if stage == "parse":
            stages.parse(df, self.output)
        elif stage == "clean":
            stages.clean(df, self.output, self.settings)
        elif stage == "features":
            stages.build_features(df, self.output)
        elif stage == "cluster":
            stages.cluster(df, self.output, self.settings)
        else:
            scores = self.output.read(stages.K_SCORES) if input_df is None else None
            stages.report(df, self.output, self.settings, scores)

        # Output built from input_df can feed the next stage, but a resumed run recomputes it.
        parameters = self._parameters(stage) if input_df is None else {"input": "given"}
        self._progress.write_json({**progress, stage: parameters})

    def clustered_products(self) -> DataFrame:
        """Read the stored products with their ``cluster`` and ``segment_group``."""
        return self.output.read(stages.CLUSTERED_PRODUCTS)

    def _stored_input(self, upstream_stages: tuple[str, ...]) -> DataFrame:
        if upstream_stages:
            stage = upstream_stages[-1]
            df = self.output.read(_TABLES_BY_STAGE[stage][0])
            if stage not in self._recorded():
                raise FileNotFoundError(
                    f"The {stage} stage's table is out of date. Run it again."
                )
            return df
        if not self.logs:
            raise ValueError("The parse stage needs a log folder.")
        return read_logs(self.output.spark, self.logs)

    def _parameters(self, stage: str) -> dict:
        """Return the parameters that a stage's output depends on, besides its input data."""
        if stage == "parse":
            return {"logs": self.logs}
        if stage in ("clean", "features"):
            return {"year": self.settings.year}
        return {**asdict(self.settings), "features": list(self.settings.features)}

    def _recorded(self) -> dict:
        try:
            return self._progress.read_json() if self._progress.exists() else {}
        except json.JSONDecodeError:
            return {}
