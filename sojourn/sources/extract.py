"""Views of the cached flat extract at each validation stage, for read-only queries."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from sojourn.operators import code_lists, decoding, validation
from sojourn.operators.observations import Observations
from sojourn.rules import DEFAULTS, Settings
from sojourn.schemas import SERIES_KEY
from sojourn.sources.inputs import Inputs
from sojourn.storage.scratch import materialize


class Extract:
    """Views of the flat extract in an input folder, each built lazily on first access."""

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        self.inputs = Inputs(spark, folder)
        self.settings = settings

    @cached_property
    def raw(self) -> DataFrame:
        """The unprocessed extract rows."""
        return self.inputs.extract()

    @cached_property
    def codes(self) -> DataFrame:
        """The current destination and market codes."""
        return materialize(
            code_lists.code_table(self.inputs.read("code_lists"), self.settings)
        )

    @cached_property
    def labelled(self) -> DataFrame:
        """All rows, with labels added for known codes."""
        return decoding.decode_labels(self.raw, self.codes)

    @cached_property
    def decoded(self) -> DataFrame:
        """The rows with a valid key, with the value still a string."""
        return decoding.decode(self.raw, self.codes)

    @cached_property
    def usable(self) -> DataFrame:
        """The decoded rows with a valid numeric value."""
        return decoding.filter_valid_values(self.decoded)

    @cached_property
    def observations(self) -> Observations:
        """The raw rows in their original file partitioning, paired with the code table."""
        return Observations(self.inputs.read("raw_observations"), self.codes)

    @cached_property
    def observed(self) -> DataFrame:
        """The usable rows aggregated to one row per series."""
        return materialize(self.observations.series())

    @cached_property
    def valid(self) -> DataFrame:
        """The series that would pass validation in a full load of the extract."""
        return validation.filter_valid_series(self.observed)

    @cached_property
    def totals(self) -> DataFrame:
        """The valid series pruned to `months` and `total`, which is much cheaper to compute."""
        series_df = self.observations.series()
        pruned_df = materialize(
            series_df.select(*SERIES_KEY, "months", "annual", "total")
        )
        return validation.filter_valid_series(pruned_df)

    def rows_of(self, series_df: DataFrame) -> DataFrame:
        """Return the observation rows for `series_df`, including its series-level columns."""
        return self.observations.rows(series_df)
