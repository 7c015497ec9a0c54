"""Reverse geocoding as a spatial join that assigns each position the address of the nearest known place."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    floor,
    max_by,
    min_by,
    row_number,
    shiftleft,
    sqrt,
    struct,
    when,
)

from wayfold.functions.addresses import ADDRESS_FIELDS, address_columns
from wayfold.functions.geodesy import (
    chord_km,
    is_position,
    sphere_vector,
    squared_chord,
)
from wayfold.functions.grid import cube_key, with_cubes_in_reach
from wayfold.operators.blocks import POINT_KEY, deduplicate_points, forward_fill
from wayfold.operators.frames import with_prefix
from wayfold.operators.sizing import broadcast_if_small, fits_broadcast, splittable
from wayfold.operators.trips import (
    ENDPOINT_ROLES,
    get_first_and_last_points,
    get_trip_endpoints,
)
from wayfold.scratch import materialize

_POSITION_COLUMNS = ("_x", "_y", "_z")
_SITE_COLUMNS = ("_site_x", "_site_y", "_site_z")
_CUBES_PER_PLACE = 8
# Quantize distances to this many steps of the search radius so that floating-point error doesn't break ties.
_DISTANCE_STEPS = 1 << 29


class AddressSource(Protocol):
    """Address lookup interface, implemented by ``PlaceIndex`` and ``GeocodeCache``."""

    def locate(
        self, df: DataFrame, fields: Sequence[str] = ADDRESS_FIELDS, prefix: str = ""
    ) -> DataFrame:
        """Add ``<prefix><field>`` for ``<prefix>latitude`` and ``<prefix>longitude``, or nulls if unmatched."""


class PlaceIndex:
    """Spatial index that finds the nearest place within ``max_km`` by great-circle distance.

    Ties are broken by lowest id. Each place is indexed under every grid cube its search radius overlaps, so
    a position only joins on its own cube. The places are broadcast if small enough, and shuffled otherwise.
    """

    def __init__(self, places: DataFrame, max_km: float = 0.5):
        if max_km <= 0:
            raise ValueError("max_km must be positive")
        valid_places = places.filter(is_position(col("latitude"), col("longitude")))
        self._places = valid_places.withColumns(address_columns())
        self._reach_km = chord_km(max_km)
        self._side_km = 2 * self._reach_km
        self._is_small = fits_broadcast(valid_places, copies=_CUBES_PER_PLACE)

        sites = _with_vector(valid_places, _SITE_COLUMNS).select(
            col("place_id").alias("_place"), *_SITE_COLUMNS
        )
        indexed_sites = with_cubes_in_reach(
            sites, "_cube", _columns(_SITE_COLUMNS), self._reach_km, self._side_km
        )
        self._sites = indexed_sites.withColumn(
            "_seniority",
            row_number().over(Window.partitionBy("_cube").orderBy("_place")),
        )

    def locate(
        self, df: DataFrame, fields: Sequence[str] = ADDRESS_FIELDS, prefix: str = ""
    ) -> DataFrame:
        """Deduplicate ``df`` and add ``<prefix><field>`` from the place nearest to each row.

        Coordinates are read from ``<prefix>latitude`` and ``<prefix>longitude``. The fields are null if
        no place is in range, and ``city`` falls back to the place's town. Rows are grouped by all their
        columns, so pass only the required ones; existing partitioning on any of them is reused.
        """
        position = _columns(_POSITION_COLUMNS)
        squared_km = squared_chord(position, _columns(_SITE_COLUMNS))
        in_range = (cube_key(position, self._side_km) == col("_cube")) & (
            squared_km <= self._reach_km**2
        )
        # Pack distance and id order into one number so that min_by stays a hash aggregate with codegen.
        quantized_distance = floor(
            sqrt(squared_km) * (_DISTANCE_STEPS / self._reach_km)
        )
        sort_key = shiftleft(quantized_distance, 32) + col("_seniority")
        place_details = with_prefix(
            self._places.select(col("place_id").alias("_place"), *fields),
            prefix,
            fields,
        )
        return (
            _with_vector(df, _POSITION_COLUMNS, prefix)
            .join(self._lookup(self._sites), in_range, "left")
            .groupBy(*df.columns)
            .agg(min_by("_place", sort_key).alias("_place"))
            .join(self._lookup(place_details), "_place", "left")
            .drop("_place")
        )

    def _lookup(self, df: DataFrame) -> DataFrame:
        return broadcast(df) if self._is_small else splittable(df)


def _columns(names: Sequence[str]) -> tuple[Column, ...]:
    return tuple(map(col, names))


def _with_vector(df: DataFrame, names: Sequence[str], prefix: str = "") -> DataFrame:
    return df.withColumns(
        dict(
            zip(
                names,
                sphere_vector(col(f"{prefix}latitude"), col(f"{prefix}longitude")),
            )
        )
    )


def locate_origins(
    trips: DataFrame,
    index: AddressSource,
    columns: Sequence[str],
    fields: Sequence[str],
) -> DataFrame:
    """Select ``trip`` and ``columns`` from trip endpoints and add ``fields`` from the place nearest the origin."""
    coordinate_columns = [
        col(f"origin_{name}").alias(name) for name in ("latitude", "longitude")
    ]
    return index.locate(trips.select("trip", *columns, *coordinate_columns), fields)


def locate_ends(
    trips: DataFrame,
    index: AddressSource,
    columns: Sequence[str],
    fields: Sequence[str],
) -> DataFrame:
    """Geocode both endpoints as in ``locate_origins``, adding ``origin_<field>`` and ``destination_<field>``."""
    coordinate_columns = [
        f"{role}_{name}"
        for role in ENDPOINT_ROLES
        for name in ("latitude", "longitude")
    ]
    geocoded = trips.select("trip", *columns, *coordinate_columns)
    for role in ENDPOINT_ROLES:
        geocoded = index.locate(geocoded, fields, f"{role}_")
    return geocoded


def geocode_endpoints(points: DataFrame, index: AddressSource) -> DataFrame:
    """Return each trip's origin and destination with the nearest ``place_id`` and address."""
    return index.locate(get_trip_endpoints(points), ["place_id", *ADDRESS_FIELDS])


def addressed_end_points(points: DataFrame, index: AddressSource) -> DataFrame:
    """Return each trip's first and last point with the nearest address."""
    return index.locate(get_first_and_last_points(points))


def attach_addresses(points: DataFrame, addresses: DataFrame) -> DataFrame:
    """Left-join the address fields on ``POINT_KEY``, leaving nulls for unmatched points."""
    return points.join(
        addresses.select(*POINT_KEY, *ADDRESS_FIELDS), list(POINT_KEY), "left"
    )


def enrich_points(points: DataFrame, index: AddressSource) -> DataFrame:
    """Build the enriched layer: deduplicated points, with an address on each trip's first and last point."""
    return attach_addresses(
        deduplicate_points(points), addressed_end_points(points, index)
    )


def forward_fill_enriched_points(points: DataFrame, index: AddressSource) -> DataFrame:
    """Build the enriched layer with nulls forward-filled within each trip.

    Only a trip's endpoints have addresses, so filling those needs no window: every point gets the first
    point's address, except that the last point keeps its own non-null fields.
    """
    endpoint = struct("segment", "step", *ADDRESS_FIELDS)
    sort_key = struct("segment", "step")
    endpoints = addressed_end_points(points, index).groupBy("trip")
    endpoints = materialize(
        endpoints.agg(
            min_by(endpoint, sort_key).alias("_first"),
            max_by(endpoint, sort_key).alias("_last"),
        )
    )
    first, last = col("_first"), col("_last")
    is_last = (col("segment") == last.segment) & (col("step") == last.step)
    address_exprs = [
        coalesce(when(is_last, last[name]), first[name]).alias(name)
        for name in ADDRESS_FIELDS
    ]
    filled = forward_fill(points, ["time", "elevation"])
    return filled.join(broadcast_if_small(endpoints), "trip").select(
        *points.columns, *address_exprs
    )
