"""Typed specifications of the seven marketplace tables.

A spec names each column's Spark type, whether it may be null, and for text
the longest value the warehouse accepts (in characters). The warehouse keeps
the types of the source tables; the limits are those of the warehouse's table
definitions. Keys and time columns drive the upserts.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Column:
    name: str
    type: str
    nullable: bool = True
    max_len: int | None = None


@dataclass(frozen=True)
class TableSpec:
    source: str  # name of the marketplace (source) table
    warehouse: str  # name of the warehouse table loaded from it
    columns: tuple[Column, ...]
    key: tuple[str, ...]
    time_column: str | None = None
    dist_key: str | None = None
    sort_key: str | None = None
    extra: dict = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def ddl(self) -> str:
        return ", ".join(f"{c.name} {c.type}" for c in self.columns)


def _c(name, type_, nullable=True, max_len=None):
    return Column(name, type_, nullable, max_len)


_LIKES = (
    "likesports",
    "liketheatre",
    "likeconcerts",
    "likejazz",
    "likeclassical",
    "likeopera",
    "likerock",
    "likevegas",
    "likebroadway",
    "likemusicals",
)

MEMBERS = TableSpec(
    source="members",
    warehouse="users",
    columns=(
        _c("userid", "bigint", False),
        _c("username", "string", True, 8),
        _c("firstname", "string", True, 30),
        _c("lastname", "string", True, 30),
        _c("city", "string", True, 30),
        _c("state", "string", True, 2),
        _c("email", "string", True, 100),
        _c("phone", "string", True, 14),
        *(_c(n, "boolean") for n in _LIKES),
    ),
    key=("userid",),
    dist_key="userid",
    sort_key="userid",
)

VENUES = TableSpec(
    source="venues",
    warehouse="venue",
    columns=(
        _c("venueid", "smallint", False),
        _c("venuename", "string", True, 100),
        _c("venuecity", "string", True, 30),
        _c("venuestate", "string", True, 2),
        _c("venueseats", "int"),
    ),
    key=("venueid",),
    dist_key="venueid",
    sort_key="venueid",
)

CATEGORIES = TableSpec(
    source="categories",
    warehouse="category",
    columns=(
        _c("catid", "smallint", False),
        _c("catgroup", "string", True, 10),
        _c("catname", "string", True, 10),
        _c("catdesc", "string", True, 50),
    ),
    key=("catid",),
    dist_key="catid",
    sort_key="catid",
)

CALENDAR = TableSpec(
    source="calendar",
    warehouse="date",
    columns=(
        _c("dateid", "smallint", False),
        _c("caldate", "date", False),
        _c("day", "string", False, 3),
        _c("week", "smallint", False),
        _c("month", "string", False, 5),
        _c("qtr", "string", False, 5),
        _c("year", "smallint", False),
        _c("holiday", "boolean"),
    ),
    key=("dateid",),
    dist_key="dateid",
    sort_key="dateid",
)

SHOWS = TableSpec(
    source="shows",
    warehouse="event",
    columns=(
        _c("eventid", "bigint", False),
        _c("venueid", "smallint", False),
        _c("catid", "smallint", False),
        _c("dateid", "smallint", False),
        _c("eventname", "string", True, 200),
        _c("starttime", "timestamp_ntz"),
    ),
    key=("eventid",),
    dist_key="eventid",
    sort_key="dateid",
)

LISTINGS = TableSpec(
    source="listings",
    warehouse="listing",
    columns=(
        _c("listid", "bigint", False),
        _c("sellerid", "bigint", False),
        _c("eventid", "bigint", False),
        _c("dateid", "smallint", False),
        _c("numtickets", "smallint", False),
        _c("priceperticket", "decimal(8,2)"),
        _c("totalprice", "decimal(8,2)"),
        _c("listtime", "timestamp_ntz"),
    ),
    key=("listid",),
    time_column="listtime",
    dist_key="listid",
    sort_key="dateid",
)

TICKET_SALES = TableSpec(
    source="ticket_sales",
    warehouse="sales",
    columns=(
        _c("salesid", "bigint", False),
        _c("listid", "bigint", False),
        _c("sellerid", "bigint", False),
        _c("buyerid", "bigint", False),
        _c("eventid", "bigint", False),
        _c("dateid", "smallint", False),
        _c("qtysold", "smallint", False),
        _c("pricepaid", "decimal(8,2)"),
        _c("commission", "decimal(8,2)"),
        _c("saletime", "timestamp_ntz"),
    ),
    key=("salesid",),
    time_column="saletime",
    # sales and listings share the listing key, so equal bucketing co-locates them
    dist_key="listid",
    sort_key="dateid",
)

# the seven marketplace tables, dimensions first
SPECS: dict[str, TableSpec] = {
    s.source: s for s in (MEMBERS, VENUES, CATEGORIES, CALENDAR, SHOWS, LISTINGS, TICKET_SALES)
}

SOURCE_TABLES: tuple[str, ...] = tuple(SPECS)

# the landing files restate these two tables as pipe-delimited lines
LANDING_TABLES: tuple[str, ...] = ("landing_lines",)
