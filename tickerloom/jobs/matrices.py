"""Publish the dense return matrices."""

from functools import partial

from pyspark.sql import DataFrame

from tickerloom.operators import matrices, sectors
from tickerloom.session import run_concurrently
from tickerloom.storage.publishing import Draft, Snapshot
from tickerloom.storage.scratch import spooled


def write_ticker_matrix(panel: DataFrame, target: str) -> Snapshot:
    """Publish `ticker_matrix`, in row segments, together with its ordered `ticker_labels`."""
    draft = Draft(panel.sparkSession, target)
    with spooled(panel.select("ticker", "date", "daily_return")) as returns:
        labels = matrices.ticker_labels(returns)
        run_concurrently(
            draft.spark,
            partial(draft.replace, "ticker_labels", labels),
            partial(
                draft.replace,
                "ticker_matrix",
                matrices.build_ticker_segments(returns, labels),
            ),
        )
    return draft.publish()


def write_sector_matrix(panel: DataFrame, target: str) -> Snapshot:
    """Publish sector returns in long format (`sector_cells`) and wide format (`sector_matrix`)."""
    draft = Draft(panel.sparkSession, target)
    with spooled(sectors.daily_returns(panel)) as sector_returns:
        run_concurrently(
            draft.spark,
            lambda: draft.replace(
                "sector_matrix", matrices.pivot_sectors(sector_returns)
            ),
            partial(
                draft.replace, "sector_cells", matrices.sector_cells(sector_returns)
            ),
        )
    return draft.publish()
