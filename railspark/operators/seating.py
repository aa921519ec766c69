"""New seats for tickets that share one.

Tickets of a ride take seats one after the other, so they are brought into order by ride and
id and read as a stream. Only the ride at hand is kept in memory: its seats, the segments sold on
each, and the tickets that wait for another seat.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railspark.operators.joins import bounded_broadcast
from railspark.operators.network import train_consist
from railspark.sources.schemas import SCHEMAS, TICKET_COLUMNS

# The functions below travel with the tasks that run them; executors need not have this package.
register_pickle_by_value(sys.modules[__name__])

SEATED = pa.schema(
    [
        ("ticket_id", pa.int64()),
        ("ride_id", pa.int64()),
        ("start_station_order", pa.int32()),
        ("end_station_order", pa.int32()),
        ("wagon_number", pa.int32()),
        ("seat_number", pa.int32()),
        ("status", pa.string()),
    ]
)
SEATED_DDL = (
    "ticket_id bigint, ride_id bigint, start_station_order int, end_station_order int, "
    "wagon_number int, seat_number int, status string"
)

Segment = tuple[int, int]
Seat = tuple[int, int]


class Ride:
    """The seats of one ride and the segments that are taken on each."""

    def __init__(self, wagons: list[dict]):
        self.seats = {w["wagon_number"]: w["seats"] for w in wagons}
        self.taken: dict[Seat, list[Segment]] = {}
        self.open: dict[Segment, Iterator[Seat]] = {}

    def exists(self, seat: tuple[int | None, int | None]) -> bool:
        wagon, number = seat
        return wagon in self.seats and number is not None and 1 <= number <= self.seats[wagon]

    def take(self, seat: Seat, segment: Segment) -> bool:
        """Take the seat unless an overlapping segment has it."""
        taken = self.taken.setdefault(seat, [])
        if any(segment[0] < end and start < segment[1] for start, end in taken):
            return False
        taken.append(segment)
        return True

    def first_free(self, segment: Segment) -> Seat | None:
        """The first seat by wagon and number that is free on the segment, now taken.

        Seats only fill up, so the search for a segment goes on where its last one ended.
        """
        if segment not in self.open:
            self.open[segment] = ((w, s) for w in sorted(self.seats) for s in range(1, self.seats[w] + 1))
        return next((seat for seat in self.open[segment] if self.take(seat, segment)), None)


def seated(rows: Iterator[tuple]) -> Iterator[tuple]:
    """``(ticket, wagon, seat, status)`` for rows ``(ride_id, wagons, ticket)`` in order.

    ``wagons`` is only set on the first row of a ride, which has no ticket. Repeated tickets count once.
    """
    ride, waiting, last = Ride([]), [], None
    for _, wagons, ticket in rows:
        if wagons is not None:
            yield from moved(ride, waiting)
            ride, waiting, last = Ride(wagons), [], None
        elif ticket != last:
            last, seat = ticket, (ticket["wagon_number"], ticket["seat_number"])
            segment = ticket["start_station_order"], ticket["end_station_order"]
            if ride.exists(seat) and ride.take(seat, segment):
                yield ticket, *seat, "kept"
            else:
                waiting.append(ticket)
    yield from moved(ride, waiting)


def moved(ride: Ride, waiting: list[dict]) -> Iterator[tuple]:
    """The same for the tickets of a ride that couldn't keep their seat."""
    for ticket in waiting:
        seat = ride.first_free((ticket["start_station_order"], ticket["end_station_order"]))
        yield ticket, *(seat or (None, None)), "moved" if seat else "unseated"


def reseat_double_bookings(
    tickets: DataFrame, ride_info: DataFrame, trains: DataFrame, wagons: DataFrame, wagon_types: DataFrame
) -> DataFrame:
    """Each ticket with its seat after double bookings are resolved, and ``kept``, ``moved`` or ``unseated``.

    The tickets of a ride are taken by ascending id. First those whose seat exists keep it, unless
    an overlapping ticket has kept it before. Then each other ticket gets the first seat
    that is free all along its segment. Exact repeats collapse, and
    tickets whose start isn't before their end are left out.
    """
    consist = train_consist(trains, wagons, wagon_types).filter("seats >= 1")
    consist = consist.groupBy("train_id").agg(F.collect_list(F.struct("wagon_number", "seats")).alias("wagons"))
    rides = ride_info.join(bounded_broadcast(consist), "train_id").select("ride_id", "wagons")
    with_seats = bounded_broadcast(rides.select("ride_id"))
    sold = tickets.select(*TICKET_COLUMNS).filter("start_station_order < end_station_order")

    # Rides without any seat need no order, however many tickets name them.
    nowhere = sold.join(with_seats, "ride_id", "left_anti").select(*TICKET_COLUMNS).distinct()
    unseated = nowhere.select(
        F.col("id").alias("ticket_id"),
        "ride_id",
        "start_station_order",
        "end_station_order",
        F.lit(None).cast("int").alias("wagon_number"),
        F.lit(None).cast("int").alias("seat_number"),
        F.lit("unseated").alias("status"),
    )

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (tuple(r.values()) for b in batches for r in b.to_pylist())
        names = "id", "ride_id", "start_station_order", "end_station_order"
        done = ((*(ticket[n] for n in names), *seat) for ticket, *seat in seated(rows))
        while part := list(islice(done, 10_000)):
            columns = [pa.array(values, field.type) for values, field in zip(zip(*part), SEATED)]
            yield pa.RecordBatch.from_arrays(columns, schema=SEATED)

    ticket = F.struct(*TICKET_COLUMNS)
    known = sold.join(with_seats, "ride_id", "left_semi")
    heads = rides.select("ride_id", "wagons", F.lit(None).cast(SCHEMAS["tickets"]).alias("ticket"))
    no_wagons = F.lit(None).cast(rides.schema["wagons"].dataType)
    listed = known.select("ride_id", no_wagons.alias("wagons"), ticket.alias("ticket"))
    by_id = [F.col(f"ticket.{c}").asc_nulls_last() for c in TICKET_COLUMNS]
    rows = heads.union(listed).repartition("ride_id")
    ordered = rows.sortWithinPartitions("ride_id", F.col("ticket").isNotNull(), *by_id)
    return ordered.mapInArrow(assign, SEATED_DDL).union(unseated)
