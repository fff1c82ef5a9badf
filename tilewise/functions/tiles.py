"""Web Mercator tile arithmetic as Spark column expressions.

A tile at zoom ``z`` is a cell of the ``2^z x 2^z`` Mercator grid. Its
*quadkey* is a string of ``z`` base-4 digits, one per zoom level, where each
digit is ``xbit + 2 * ybit`` read from the top bit down; a prefix of a key is
an ancestor tile. Interleaving the bits of ``x`` and ``y`` gives the same
information as a single 64-bit *Morton code*: the quadkey is exactly that code
written in base 4 and left-padded to ``z`` digits. The engine groups and joins
on the Morton code (a fixed-width long) and renders quadkey strings only for
output, which keeps aggregation keys small.

Every function here returns a ``Column`` built from Spark built-ins, so the
work stays inside whole-stage code generation on the executors.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Latitude limits of the square Web Mercator world and longitude limits.
MIN_LATITUDE = -85.05112878
MAX_LATITUDE = 85.05112878
MIN_LONGITUDE = -180.0
MAX_LONGITUDE = 180.0

# Largest zoom whose tile columns fit the 32-bit arithmetic of the key format.
MAX_ZOOM = 30

def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _zoom(zoom) -> Column:
    return F.lit(zoom) if isinstance(zoom, int) else _col(zoom)


def check_zoom(zoom: int) -> int:
    if not isinstance(zoom, int) or not 0 <= zoom <= MAX_ZOOM:
        raise ValueError(f"zoom must be an integer from 0 to {MAX_ZOOM}, got {zoom!r}")
    return zoom


def usable_point(lat, lon) -> Column:
    """True when both coordinates are present and not NaN."""
    lat, lon = _col(lat), _col(lon)
    return lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)


def grid_size(zoom) -> Column:
    """``2^zoom`` as a long."""
    if isinstance(zoom, int):
        return F.lit(1 << zoom)
    return F.call_function("shiftleft", F.lit(1).cast("long"), _zoom(zoom).cast("int"))


def raw_tile_x(lon, zoom) -> Column:
    """Unwrapped column index: clip, project, truncate toward zero.

    Null when the longitude is null or NaN. Longitude 180 gives ``2^zoom``.
    """
    lon = _col(lon)
    n = grid_size(zoom).cast("double")
    clipped = F.least(F.greatest(lon, F.lit(MIN_LONGITUDE)), F.lit(MAX_LONGITUDE))
    x = n * ((clipped + F.lit(180.0)) / F.lit(360.0))
    return F.when(lon.isNotNull() & ~F.isnan(lon), x.cast("long"))


def raw_tile_y(lat, zoom) -> Column:
    """Unwrapped row index: clip, project, truncate toward zero.

    Truncation (not floor) matters at the north limit, where the projected value
    is a hair below zero. The south limit gives ``2^zoom``.
    """
    lat = _col(lat)
    n = grid_size(zoom).cast("double")
    clipped = F.least(F.greatest(lat, F.lit(MIN_LATITUDE)), F.lit(MAX_LATITUDE))
    # lat * pi / 180 on purpose: radians() rounds differently on some inputs.
    phi = clipped * F.lit(math.pi) / F.lit(180.0)
    y = n * (F.lit(1.0) - F.log(F.tan(phi) + F.lit(1.0) / F.cos(phi)) / F.lit(math.pi)) / F.lit(2.0)
    return F.when(lat.isNotNull() & ~F.isnan(lat), y.cast("long"))


def fit_to_grid(v, zoom, edges: str = "wrap") -> Column:
    """Bring an unwrapped index into ``0 .. 2^zoom - 1``.

    ``wrap`` keeps the low ``zoom`` bits, so the east and south edges wrap to 0,
    which is what published keys use; ``clamp`` pins them to the last tile.
    """
    v = _col(v)
    n = grid_size(zoom)
    if edges == "wrap":
        return F.pmod(v, n)
    if edges == "clamp":
        return F.least(F.greatest(v, F.lit(0).cast("long")), n - F.lit(1))
    raise ValueError(f"edges must be 'wrap' or 'clamp', got {edges!r}")


def tile_x(lon, zoom, edges: str = "wrap") -> Column:
    return fit_to_grid(raw_tile_x(lon, zoom), zoom, edges)


def tile_y(lat, zoom, edges: str = "wrap") -> Column:
    return fit_to_grid(raw_tile_y(lat, zoom), zoom, edges)


# Byte lookup tables, built by rule: SPREAD_BYTE[b] moves bit i of b to bit
# 2i; EVEN_BITS_BYTE[b] gathers bits 0, 2, 4, 6 of b into bits 0-3.
SPREAD_BYTE = [sum(((b >> i) & 1) << (2 * i) for i in range(8)) for b in range(256)]
EVEN_BITS_BYTE = [sum(((b >> (2 * i)) & 1) << i for i in range(4)) for b in range(256)]


def _table(values) -> Column:
    return F.array(*[F.lit(v).cast("long") for v in values])


def spread_bits(v) -> Column:
    """Move bit ``i`` of a non-negative long below 2^32 to bit ``2i``.

    Uses one lookup per byte, so the input is referenced a fixed number of
    times and the expression stays small when the optimizer inlines it.
    """
    v = _col(v).cast("long")
    table = _table(SPREAD_BYTE)
    out = None
    for k in range(4):
        part = F.shiftleft(F.get(table, F.shiftright(v, 8 * k).bitwiseAND(F.lit(255)).cast("int")), 16 * k)
        out = part if out is None else out.bitwiseOR(part)
    return out


def compact_bits(v) -> Column:
    """Inverse of :func:`spread_bits`: gather the even bits of a long."""
    v = _col(v).cast("long")
    table = _table(EVEN_BITS_BYTE)
    out = None
    for k in range(8):
        part = F.shiftleft(F.get(table, F.shiftright(v, 8 * k).bitwiseAND(F.lit(255)).cast("int")), 4 * k)
        out = part if out is None else out.bitwiseOR(part)
    return out


def morton(x, y) -> Column:
    """Interleave ``x`` into even and ``y`` into odd bits (the tile's Morton code)."""
    return spread_bits(x).bitwiseOR(F.shiftleft(spread_bits(y), 1))


def code_x(code) -> Column:
    """Tile column of a Morton code."""
    return compact_bits(code)


def code_y(code) -> Column:
    """Tile row of a Morton code."""
    return compact_bits(F.shiftright(_col(code), 1))


def _masks(zoom) -> tuple[Column, Column]:
    """Masks of the x (even) and y (odd) bits of a zoom-``zoom`` Morton code."""
    if isinstance(zoom, int):
        full = (1 << (2 * zoom)) - 1
        return F.lit(0x5555555555555555 & full), F.lit(0x2AAAAAAAAAAAAAAA & full)
    full = F.call_function("shiftleft", F.lit(1).cast("long"), (_zoom(zoom) * F.lit(2)).cast("int")) - F.lit(1)
    return F.lit(0x5555555555555555).bitwiseAND(full), F.lit(0x2AAAAAAAAAAAAAAA).bitwiseAND(full)


def move_code(code, zoom, dx=0, dy=0) -> Column:
    """Morton code of the tile ``dx`` columns east and ``dy`` rows south, wrapping.

    Works on the interleaved code directly (dilated-integer arithmetic): the
    other axis's bits are filled with ones so a carry runs through them, and
    the masks keep the result modulo ``2^zoom`` on both axes. ``dx`` and
    ``dy`` are integers or long columns (tile counts, may be negative).
    """
    code = _col(code)
    xm, ym = _masks(zoom)
    out = code
    for delta, mine, other, shift in ((dx, xm, ym, 0), (dy, ym, xm, 1)):
        if isinstance(delta, int) and delta == 0:
            continue
        d = F.lit(delta) if isinstance(delta, int) else _col(delta)
        dilated_up = F.shiftleft(spread_bits(F.abs(d)), shift)
        forward = out.bitwiseOR(other) + dilated_up
        backward = out.bitwiseAND(mine) - dilated_up
        moved = F.when(d >= 0, forward).otherwise(backward).bitwiseAND(mine)
        out = moved.bitwiseOR(out.bitwiseAND(other))
    return out


def quadkey_from_code(code, zoom) -> Column:
    """Render a Morton code as a ``zoom``-digit base-4 quadkey (leading zeros kept).

    Zoom 0 gives the empty string; a null code gives null.
    """
    code = _col(code)
    digits = F.conv(code.cast("string"), 10, 4)
    return F.when(code.isNotNull(), F.lpad(digits, _zoom(zoom).cast("int"), "0"))


def parent_code(code, from_zoom, to_zoom) -> Column:
    """Morton code of the ancestor at ``to_zoom`` (``to_zoom <= from_zoom``)."""
    if isinstance(from_zoom, int) and isinstance(to_zoom, int):
        return F.shiftright(_col(code), 2 * (from_zoom - to_zoom))
    shift = (_zoom(from_zoom) - _zoom(to_zoom)) * F.lit(2)
    return F.call_function("shiftright", _col(code), shift.cast("int"))


def tile_number(code, zoom) -> Column:
    """One long for a tile of any zoom: in base 4, a 1 and then the digits of its quadkey."""
    one = F.lit(1).cast("long")
    if isinstance(zoom, int):
        return _col(code) + F.lit(1 << (2 * zoom)).cast("long")
    return _col(code) + F.call_function("shiftleft", one, (_zoom(zoom) * F.lit(2)).cast("int"))


def quadkey_from_number(number) -> Column:
    """The quadkey of a :func:`tile_number`."""
    return F.substring(F.conv(_col(number).cast("string"), 10, 4), 2, MAX_ZOOM)


def valid_quadkey(key) -> Column:
    """A key is valid if non-null, at most 30 characters, and only digits 0-3.

    No trimming: a space makes a key invalid. The empty string is the zoom-0 tile.
    """
    key = _col(key)
    return F.coalesce(
        key.isNotNull() & (F.length(key) <= MAX_ZOOM) & key.rlike("^[0-3]*$"), F.lit(False)
    )


def code_from_quadkey(key) -> Column:
    """Morton code of a valid quadkey (0 for the empty key); null when invalid."""
    key = _col(key)
    return F.when(
        valid_quadkey(key),
        F.when(F.length(key) == 0, F.lit(0).cast("long")).otherwise(F.conv(key, 4, 10).cast("long")),
    )


def haversine_m(lat1, lon1, lat2, lon2, radius_m: float = 6371008.8) -> Column:
    """Great-circle distance in metres between two points given in degrees."""
    p1 = _col(lat1) * F.lit(math.pi / 180.0)
    p2 = _col(lat2) * F.lit(math.pi / 180.0)
    dp = p2 - p1
    dl = (_col(lon2) - _col(lon1)) * F.lit(math.pi / 180.0)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2.0 * radius_m) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))
