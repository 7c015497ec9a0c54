"""Distances on the Earth, as column expressions that run in the JVM."""

import math
from collections.abc import Callable
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asin,
    atan,
    atan2,
    coalesce,
    col,
    cos,
    greatest,
    hypot,
    least,
    lit,
    radians,
    sequence,
    signum,
    sin,
    sqrt,
    struct,
    tan,
    transform,
    when,
)

# WGS-84 ellipsoid parameters, and the mean radius used for spherical approximations.
EQUATOR_RADIUS_KM = 6378.137
FLATTENING = 1 / 298.257223563
MEAN_RADIUS_KM = 6371.0088
KM_PER_DEGREE = math.radians(MEAN_RADIUS_KM)

_POLAR_RADIUS_KM = EQUATOR_RADIUS_KM * (1 - FLATTENING)
_ECCENTRICITY_SQUARED = FLATTENING * (2 - FLATTENING)
_SHORT_LINE_DEGREES = 0.1
_BISECTIONS = 26


def wrap_longitude(degrees: Column) -> Column:
    """Wrap a longitude or longitude difference to [-180, 180). In-range values are returned unchanged."""
    return (
        when(degrees >= 180, degrees - 360)
        .when(degrees < -180, degrees + 360)
        .otherwise(degrees)
    )


def is_position(latitude: Column, longitude: Column) -> Column:
    """Return whether both coordinates are in range. False for null and NaN."""
    return coalesce(
        latitude.between(-90, 90) & longitude.between(-180, 180), lit(False)
    )


def sphere_vector(latitude: Column, longitude: Column) -> tuple[Column, Column, Column]:
    """Convert a position to Earth-centred x, y and z in km on the mean-radius sphere."""
    xy_radius = MEAN_RADIUS_KM * cos(radians(latitude))
    return (
        xy_radius * cos(radians(longitude)),
        xy_radius * sin(radians(longitude)),
        MEAN_RADIUS_KM * sin(radians(latitude)),
    )


def vector_position(x: Column, y: Column, z: Column) -> tuple[Column, Column]:
    """Convert a Cartesian vector of any magnitude to latitude and longitude."""
    return F.degrees(atan2(z, hypot(x, y))), F.degrees(atan2(y, x))


def squared_chord(a: tuple[Column, ...], b: tuple[Column, ...]) -> Column:
    """Return the squared chord length between two ``sphere_vector``s, which is monotonic in great-circle distance."""
    dx, dy, dz = (coord_a - coord_b for coord_a, coord_b in zip(a, b))
    return dx * dx + dy * dy + dz * dz


def chord_km(great_circle_km: float) -> float:
    """Convert a great-circle distance to the corresponding chord length in km."""
    return (
        2
        * MEAN_RADIUS_KM
        * math.sin(min(great_circle_km / MEAN_RADIUS_KM, math.pi) / 2)
    )


@cache
def geodesic_km(
    latitude_a: str, longitude_a: str, latitude_b: str, longitude_b: str
) -> Column:
    """Compute the WGS-84 geodesic distance between two positions, given their coordinate column names.

    The result is accurate to a millimetre everywhere, including antipodes, and null if any coordinate is null.
    Nearly all GPS legs are short and use a closed-form formula; only longer ones need the iterative solver.
    """
    lat_a = col(latitude_a)
    lat_b = col(latitude_b)
    raw_delta_lon = F.abs(col(longitude_b) - col(longitude_a))
    delta_lon = least(raw_delta_lon, 360 - raw_delta_lon)
    is_short = (F.abs(lat_b - lat_a) + delta_lon < _SHORT_LINE_DEGREES) | (
        F.abs(lat_a + lat_b) == 180
    )
    return when(is_short, _short_geodesic_km(lat_a, lat_b, delta_lon)).when(
        ~is_short, _long_geodesic_km(lat_a, lat_b, delta_lon)
    )


def _short_geodesic_km(
    latitude_a: Column, latitude_b: Column, delta_lon: Column
) -> Column:
    """Apply Gauss's mid-latitude formula: great-circle distance on a sphere fitted locally to the ellipsoid."""
    half_degree = math.pi / 360
    colatitude = (180 - F.abs(latitude_a + latitude_b)) * half_degree
    curvature = 1 - _ECCENTRICITY_SQUARED * cos(colatitude) * cos(colatitude)
    half_delta_lat = (
        (latitude_b - latitude_a)
        * (half_degree * (1 - _ECCENTRICITY_SQUARED))
        / curvature
    )
    lon_term = sin(delta_lon * half_degree) * sin(colatitude)
    lat_term = cos(delta_lon * half_degree) * sin(half_delta_lat)
    return 2 * EQUATOR_RADIUS_KM / sqrt(curvature) * asin(hypot(lon_term, lat_term))


def _long_geodesic_km(
    latitude_a: Column, latitude_b: Column, delta_lon: Column
) -> Column:
    """Compute the geodesic distance by bisection on the initial azimuth.

    Starting from the point farther from the equator, the end longitude increases monotonically
    with the azimuth (Karney, J. Geodesy 87, 2013), so bisection always converges, unlike the usual
    fixed-point iteration near the antipode. The series expansions are from Vincenty (1975).
    """
    far_lat = _reduced_latitude(greatest(F.abs(latitude_a), F.abs(latitude_b)))
    near_lat = _reduced_latitude(least(F.abs(latitude_a), F.abs(latitude_b)))
    steps = transform(
        sequence(lit(1), lit(_BISECTIONS)), lambda n: math.pi * F.pow(0.5, n)
    )
    placeholders = (
        lit(0.0).alias(name) for name in ("sin_crossing", "arc", "cos_middle")
    )
    initial_line = struct(
        lit(0.0).alias("azimuth"), *placeholders, lit(1.0).alias("shortfall")
    )

    def solve_by_bisection(endpoints: Column) -> Column:
        return aggregate(
            steps,
            initial_line,
            lambda line, step: _trace_geodesic(
                endpoints, line.azimuth + signum(line.shortfall) * step
            ),
            _geodesic_length_km,
        )

    return _let(
        solve_by_bisection,
        sin_far=sin(far_lat),
        cos_far=cos(far_lat),
        sin_near=sin(near_lat) * -signum(latitude_a * latitude_b),
        cos2_gap=sin(far_lat - near_lat) * sin(far_lat + near_lat),
        east=radians(delta_lon),
    )


def _trace_geodesic(endpoints: Column, azimuth: Column) -> Column:
    """Trace a geodesic at ``azimuth`` from the endpoint farther from the equator to the other's latitude."""

    def solve_on_sphere(direction: Column) -> Column:
        end_north = sqrt(direction.north**2 + endpoints.cos2_gap)
        arc_to_equator = atan2(endpoints.sin_far, direction.north)
        arc_from_equator = atan2(endpoints.sin_near, end_north)
        cos2_crossing = 1 - direction.east**2
        return _let(
            apply_ellipsoid_correction,
            sin_crossing=direction.east,
            arc=arc_to_equator + arc_from_equator,
            cos_middle=cos(arc_from_equator - arc_to_equator),
            east=atan2(direction.east * endpoints.sin_far, direction.north)
            + atan2(direction.east * endpoints.sin_near, end_north),
            c=FLATTENING
            / 16
            * cos2_crossing
            * (4 + FLATTENING * (4 - 3 * cos2_crossing)),
        )

    def apply_ellipsoid_correction(line: Column) -> Column:
        c = line.c
        arc = line.arc
        cos_middle = line.cos_middle
        series = arc + c * sin(arc) * (
            cos_middle + c * cos(arc) * (2 * cos_middle**2 - 1)
        )
        delta_lon = line.east - (1 - c) * FLATTENING * line.sin_crossing * series
        return struct(
            azimuth.alias("azimuth"),
            line.sin_crossing.alias("sin_crossing"),
            arc.alias("arc"),
            cos_middle.alias("cos_middle"),
            (endpoints.east - delta_lon).alias("shortfall"),
        )

    return _let(
        solve_on_sphere,
        east=sin(azimuth) * endpoints.cos_far,
        north=cos(azimuth) * endpoints.cos_far,
    )


def _geodesic_length_km(line: Column) -> Column:
    """Compute the length of a geodesic, with a first-order correction for the residual longitude error."""
    u2 = (1 - line.sin_crossing**2) * (
        _ECCENTRICITY_SQUARED / (1 - _ECCENTRICITY_SQUARED)
    )
    scale = sqrt(1 + u2)

    def compute_length(bindings: Column) -> Column:
        k = bindings.k
        arc = line.arc
        cos_middle = line.cos_middle
        b = k * (1 - 3 / 8 * k**2)
        third_order = (
            b / 6 * cos_middle * (4 * sin(arc) ** 2 - 3) * (4 * cos_middle**2 - 3)
        )
        delta_arc = (
            b
            * sin(arc)
            * (cos_middle + b / 4 * (cos(arc) * (2 * cos_middle**2 - 1) - third_order))
        )
        return _POLAR_RADIUS_KM * (1 + k**2 / 4) / (1 - k) * (arc - delta_arc)

    residual_km = EQUATOR_RADIUS_KM * line.sin_crossing * line.shortfall
    return _let(compute_length, k=(scale - 1) / (scale + 1)) + residual_km


def _reduced_latitude(degrees: Column) -> Column:
    return atan((1 - FLATTENING) * tan(radians(degrees)))


def _let(body: Callable[[Column], Column], **values: Column) -> Column:
    """Evaluate each of ``values`` once and pass them to ``body`` as one struct."""
    bindings = struct(*(value.alias(name) for name, value in values.items()))
    return transform(array(bindings), body)[0]
