"""Long-running service for the end-to-end order pipeline."""

from __future__ import annotations

from threading import Event

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.plans.layout import Layout
from ledgerloom.sources.order_api import OrderApi
from ledgerloom.sources.transport import HTTP, Transport
from ledgerloom.streaming.orders import (
    start_loader,
    start_poller,
    start_summary_refresh,
)
from ledgerloom.streaming.receipts import start_collector
from ledgerloom.streaming.runner import (
    EVERY_20_SECONDS,
    Trigger,
    await_full_micro_batch,
)


class OrderService:
    """Runs the poller, loader, summary refresh and receipt collector as concurrent streams.

    The streams share only the storage layout, and each is the sole writer of its own tables, so a
    slow download never blocks the ledger. After a shutdown or crash, a new service on the same
    layout resumes processing. Exiting a ``with`` block stops all streams.
    """

    def __init__(
        self,
        layout: Layout,
        requests: DataFrame,
        api: OrderApi,
        transport: Transport = HTTP,
        trigger: Trigger = EVERY_20_SECONDS,
    ):
        self._spark = requests.sparkSession
        self._layout = layout
        self._requests = requests
        self._api = api
        self._transport = transport
        self._trigger = trigger
        self.streams: dict[str, StreamingQuery] = {}

    def start(self) -> None:
        """Start all four streams, running polls and collector cycles on every trigger.

        Downloads are limited to half the cores because a task holds its core while blocked on I/O.
        """
        self.start_orders()
        self.start_receipts(
            tasks=max(1, self._spark.sparkContext.defaultParallelism // 2)
        )

    def start_orders(self, schedule: DataFrame | None = None) -> None:
        """Start the poller, loader and summary refresh. If given, ``schedule`` drives the polls."""
        spark = self._spark
        layout = self._layout
        trigger = self._trigger
        self.streams["poller"] = start_poller(
            self._requests,
            self._api,
            layout.landing,
            layout.poll_log,
            layout.checkpoints / "poller",
            trigger,
            schedule,
        )
        self.streams["loader"] = start_loader(
            spark,
            layout.landing,
            layout.ledger,
            layout.checkpoints / "loader",
            trigger,
            layout.poll_log,
        )
        self.streams["summary"] = start_summary_refresh(
            spark,
            layout.ledger,
            layout.summary,
            layout.checkpoints / "summary",
            trigger,
        )

    def start_receipts(
        self, schedule: DataFrame | None = None, tasks: int | None = None
    ) -> None:
        """Start the receipt collector. If given, ``schedule`` supplies the cycle numbers to run."""
        collector = self._layout.collector(self._spark, self._transport, tasks)
        checkpoint = self._layout.checkpoints / "collector"
        self.streams["collector"] = start_collector(
            collector, checkpoint, self._trigger, schedule
        )

    def catch_up(self) -> None:
        """Block until all scheduled work is processed. Not for tick-driven polls or cycles."""
        for name, query in self.streams.items():
            if name == "loader":
                await_full_micro_batch(query)
            else:
                query.processAllAvailable()

    def wait(self, until: Event) -> None:
        """Block until the event is set or a stream terminates, raising its error if it failed."""
        while not until.wait(1):
            for query in self.streams.values():
                if not query.isActive:
                    query.awaitTermination()
                    return

    def stop(self) -> None:
        """Stop all streams. Interrupted work is reprocessed on restart."""
        for query in self.streams.values():
            query.stop()

    def __enter__(self) -> OrderService:
        return self

    def __exit__(self, *_: object) -> None:
        self.stop()
