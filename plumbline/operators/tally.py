"""Row counts collected as observed metrics during an existing Spark action."""

from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count_if, lit


class ObservedCounts:
    """Collect row counts for a DataFrame with a Spark ``Observation``.

    ``rows`` counts all rows, or those matching ``only`` if given. Each of ``conditions`` adds a named count.

    Use ``frame`` in place of the original DataFrame, and read :attr:`counts` only after an action on it completes.
    Counts in a write stage are exact. Rows observed before a shuffle can be counted twice if their stage is
    retried after an executor is lost.
    """

    def __init__(
        self, df: DataFrame, only: Column | None = None, **conditions: Column
    ) -> None:
        self._original = df
        self._observation = Observation()
        conditions["rows"] = lit(True) if only is None else only
        self._aggregates = [
            count_if(condition).alias(name) for name, condition in conditions.items()
        ]
        self.frame = df.observe(self._observation, *self._aggregates)

    @cached_property
    def counts(self) -> dict[str, int]:
        """Return the counts by name.

        Adaptive query execution prunes empty subplans along with their metrics. Spark then has no metrics
        row to return, so this falls back to a separate aggregation.
        """
        try:
            metrics = self._observation.get
        except Py4JJavaError:
            metrics = None
        return metrics or self._original.agg(*self._aggregates).first().asDict()
