"""Find random hash thresholds that select an exact number of rows per stratum, without sorting.

Input rows have a ``stratum`` and a random hash in ``lot``. A histogram of the hashes locates the bin with the
target rank, and a histogram of that bin narrows the range further. A trillion rows take four aggregation passes.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.lots import RANDOM_HASH_RANGE
from quayside.functions.ratios import integer_divide

# Bins per histogram and maximum number of strata. Together they bound the data collected to the driver.
HISTOGRAM_CELLS = 1024
MAX_STRATA = 64

Stratum = str | None
Histogram = Mapping[int, int]


@dataclass
class _RankSearch:
    """Search state for the threshold that has exactly ``rank`` of a stratum's hashes below it.

    The threshold lies in ``[low, low + width)``, which holds ``n_rows`` hashes; ``rank`` is relative to ``low``.
    """

    stratum: Stratum
    rank: int
    low: int = 0
    width: int = RANDOM_HASH_RANGE
    n_rows: int = RANDOM_HASH_RANGE

    @property
    def settled(self) -> bool:
        return self.rank == 0 or self.width == 1

    @property
    def cell_width(self) -> int:
        return (
            1
            if self.n_rows <= HISTOGRAM_CELLS
            else max(self.width // HISTOGRAM_CELLS, 1)
        )

    def cell(self) -> Column:
        """Return a row's histogram bin, or null if it is outside the search range or stratum."""
        in_range = F.expr(f"lot BETWEEN {self.low} AND {self.low + self.width - 1}")
        return F.when(
            in_range & self.in_stratum(),
            F.expr(f"(lot - {self.low}) DIV {self.cell_width}"),
        )

    def in_stratum(self) -> Column:
        return F.col("stratum").eqNullSafe(self.stratum)

    def narrow(self, histogram: Histogram) -> None:
        bin_width = self.cell_width
        for bin_index, n_rows in sorted(histogram.items()):
            if self.rank < n_rows:
                self.low, self.width, self.n_rows = (
                    self.low + bin_index * bin_width,
                    bin_width,
                    n_rows,
                )
                return
            self.rank -= n_rows
        self.low, self.width = min(self.low + self.width, RANDOM_HASH_RANGE - 1), 1


def _collect_histograms(counts: DataFrame) -> dict:
    histograms = defaultdict(dict)
    for key, bin_index, n_rows in counts.collect():
        histograms[key][bin_index] = n_rows
    return histograms


def compute_stratum_histograms(hashed_df: DataFrame) -> dict[Stratum, Histogram] | None:
    """Return a hash histogram per stratum in deterministic order, or None if :data:`MAX_STRATA` is exceeded."""
    counts = hashed_df.groupBy(
        "stratum", integer_divide("lot", RANDOM_HASH_RANGE // HISTOGRAM_CELLS)
    ).count()
    histograms = _collect_histograms(counts.limit(MAX_STRATA * HISTOGRAM_CELLS + 1))
    if len(histograms) > MAX_STRATA:
        return None
    return {stratum: histograms[stratum] for stratum in sorted(histograms, key=repr)}


def build_quota_filters(
    hashed_df: DataFrame,
    histograms: Mapping[Stratum, Histogram],
    quotas: Sequence[tuple[Stratum, int]],
) -> dict[tuple[Stratum, int], Column]:
    """For each ``(stratum, n)`` in ``quotas``, build a filter for the stratum's ``n`` rows with the lowest hashes."""
    searches = {quota: _RankSearch(*quota) for quota in quotas}
    for search in searches.values():
        search.narrow(histograms[search.stratum])
    while pending := [search for search in searches.values() if not search.settled]:
        bins = hashed_df.select(
            F.posexplode(F.array(*(search.cell() for search in pending))).alias(
                "search", "cell"
            )
        )
        refined_histograms = _collect_histograms(
            bins.dropna().groupBy("search", "cell").count()
        )
        for index, search in enumerate(pending):
            search.narrow(refined_histograms[index])
    return {
        quota: search.in_stratum() & (F.col("lot") < search.low)
        for quota, search in searches.items()
    }
