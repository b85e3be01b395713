"""Live rankings: the busiest zones of each district and the most frequent routes."""

from pyspark.sql import DataFrame, SparkSession

from cubemill.operators.frames import aggregate, top_per_group, union_all
from cubemill.operators.trips import usable_trips, with_zone_names
from cubemill.schema import ROUTE
from cubemill.sinks.parquet import KeyedTable, ParquetTable, open_totals_table
from cubemill.streaming.runner import MicroBatch


class DistrictTopZones:
    """Tracks the ``count`` busiest zones per district and day, re-ranking only affected days."""

    _ZONE_DAY = {"pickup_day": "date", "pulocationid": "int"}
    _SUMS = {"n_trips": "bigint", "revenue": "double"}
    _PLACE = {"pickup_day": "date", "district": "string", "zone_rank": "int"}
    _TYPES = {**_PLACE, "pulocationid": "int", "zone_name": "string", **_SUMS}

    def __init__(
        self, spark: SparkSession, folder: str, zones: DataFrame, count: int = 3
    ):
        self.zones = zones
        self.count = count
        self._totals = open_totals_table(
            spark, f"{folder}/totals", self._ZONE_DAY, self._SUMS
        )
        # Version by trip count: a ranking based on more trips is newer and overwrites the old row.
        self.table = KeyedTable(
            spark,
            f"{folder}/ranking",
            {**self._TYPES, "district_trips": "bigint"},
            tuple(self._PLACE),
            version=["district_trips"],
        )

    def write(self, micro_batch: MicroBatch) -> None:
        if not micro_batch.n_trips:
            return
        trips = usable_trips(micro_batch.trips).selectExpr(
            "*", "1L AS n_trips", "total_amount AS revenue"
        )
        self._totals.append(trips, micro_batch.write_id)
        updates = self._totals.written_by(micro_batch.write_id)
        totals = self._totals.read().join(updates, "pickup_day", "left_semi")
        enriched = with_zone_names(totals, self.zones).selectExpr(
            "*",
            "sum(n_trips) OVER (PARTITION BY pickup_day, district) AS district_trips",
        )
        order_by = ["n_trips DESC", "pulocationid"]
        ranking = top_per_group(
            enriched, ["pickup_day", "district"], order_by, self.count, "zone_rank"
        )
        self.table.append(ranking, micro_batch.write_id)

    def ranking(self) -> DataFrame:
        return self.table.read().selectExpr(*self._TYPES)


class HeavyHitterRoutes:
    """Tracks the most frequent routes with a Misra-Gries summary of ``n_counters`` rows.

    Each micro-batch's exact counts are merged into the summary, and then all counts are decremented
    by the (n_counters + 1)-th largest (Agarwal et al., "Mergeable Summaries", 2012). After N trips,
    regardless of ordering or batching, a count is underestimated by at most N / (n_counters + 1).
    An extra row with a null route stores N.
    """

    def __init__(self, spark: SparkSession, path: str, n_counters: int = 4_000):
        self.n_counters = n_counters
        self.table = ParquetTable(
            spark, path, {**dict.fromkeys(ROUTE, "int"), "n_trips": "bigint"}
        )

    def write(self, micro_batch: MicroBatch) -> None:
        if not micro_batch.n_trips:
            return
        summary = self.table.read(before=micro_batch.write_id)
        trips = micro_batch.trips.selectExpr(*ROUTE, "1L AS n_trips")
        routes = union_all([summary.filter("pulocationid IS NOT NULL"), trips])
        counts = aggregate(routes, ROUTE, "sum(n_trips) AS n_trips")
        top_counts = counts.orderBy("n_trips", *ROUTE, ascending=False).limit(
            self.n_counters + 1
        )
        decrement = f"IF(count(*) OVER () > {self.n_counters}, min(n_trips) OVER (), 0)"
        counters = top_counts.selectExpr(
            *ROUTE, f"n_trips - {decrement} AS n_trips"
        ).filter("n_trips > 0")
        total = summary.filter("pulocationid IS NULL").selectExpr(
            f"coalesce(sum(n_trips), 0) + {micro_batch.n_trips} AS n_trips"
        )
        self.table.replace(union_all([counters, total]), micro_batch.write_id)

    def routes(self, one_in: int = 1_000) -> DataFrame:
        """Return the routes guaranteed to account for at least ``1 / one_in`` of all trips.

        Every route with at least twice that share is included.
        """
        if one_in > self.n_counters + 1:
            raise ValueError(
                f"{self.n_counters} counters cannot resolve one trip in {one_in}"
            )
        estimates = self.table.read().selectExpr(
            *ROUTE, "max(n_trips) OVER () AS total_trips", "n_trips AS approx_trips"
        )
        return estimates.filter(
            f"pulocationid IS NOT NULL AND approx_trips * {one_in} >= total_trips"
        )
