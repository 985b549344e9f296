"""A small GeoTIFF codec (NumPy + zlib) used inside Arrow batches on executors.

Reads classic TIFF in either byte order, stripped or tiled, chunky or planar, with no
compression, deflate or LZW and the horizontal and floating-point predictors; integer
and float samples of 8 to 64 bits. GeoTIFF georeferencing comes from the pixel-scale and
tie-point tags (north-up grids only) and the EPSG code in the geo-key directory. The
GDAL NoData (42113) and metadata (42112) text tags are read and written.

Writes little-endian, stripped, deflate-compressed files with the same tags, so a file
written here reads back to the same grid and cells.
"""

from __future__ import annotations

import re
import struct
import zlib
from dataclasses import dataclass, field

import numpy as np

# TIFF tag numbers used by the codec.
IMAGE_WIDTH, IMAGE_LENGTH, BITS_PER_SAMPLE, COMPRESSION = 256, 257, 258, 259
PHOTOMETRIC, STRIP_OFFSETS, SAMPLES_PER_PIXEL, ROWS_PER_STRIP = 262, 273, 277, 278
STRIP_BYTE_COUNTS, PLANAR_CONFIG, PREDICTOR, SAMPLE_FORMAT = 279, 284, 317, 339
TILE_WIDTH, TILE_LENGTH, TILE_OFFSETS, TILE_BYTE_COUNTS = 322, 323, 324, 325
MODEL_PIXEL_SCALE, MODEL_TIEPOINT, GEO_KEY_DIRECTORY = 33550, 33922, 34735
GDAL_METADATA, GDAL_NODATA = 42112, 42113
# Geo keys that carry an EPSG code: projected, then geographic CRS.
PROJECTED_CS_KEY, GEOGRAPHIC_CS_KEY = 3072, 2048

# Byte size and struct code of each TIFF field type.
FIELD_TYPES = {
    1: (1, "B"), 2: (1, "s"), 3: (2, "H"), 4: (4, "I"), 5: (8, "II"), 6: (1, "b"),
    7: (1, "B"), 8: (2, "h"), 9: (4, "i"), 10: (8, "ii"), 11: (4, "f"), 12: (8, "d"),
    16: (8, "Q"), 17: (8, "q"),
}
# (sample format, bits) -> cell type name; format 1 unsigned, 2 signed, 3 float.
CELL_TYPES = {
    (1, 8): "uint8", (1, 16): "uint16", (1, 32): "uint32", (2, 8): "int8", (2, 16): "int16",
    (2, 32): "int32", (3, 32): "float32", (3, 64): "float64",
}
NUMPY_TYPES = {
    "uint8": "u1", "uint16": "u2", "uint32": "u4", "int8": "i1", "int16": "i2", "int32": "i4",
    "float32": "f4", "float64": "f8",
}


class TiffError(ValueError):
    """The bytes are not a TIFF this codec can read."""


@dataclass
class Raster:
    cols: int
    rows: int
    bands: list  # one float64 ndarray of rows*cols per band, NaN = NoData
    cell_type: str
    crs: str | None = None
    xmin: float | None = None
    ymax: float | None = None
    scale_x: float | None = None
    scale_y: float | None = None
    nodata: float | None = None
    tags: dict = field(default_factory=dict)

    @property
    def xmax(self) -> float | None:
        return None if self.xmin is None else self.xmin + self.cols * self.scale_x

    @property
    def ymin(self) -> float | None:
        return None if self.ymax is None else self.ymax - self.rows * self.scale_y


def _read_ifd(buf: bytes, e: str) -> dict:
    if len(buf) < 8:
        raise TiffError("truncated header")
    magic, off = struct.unpack(e + "HI", buf[2:8])
    if magic == 43:
        raise TiffError("BigTIFF is not supported")
    if magic != 42:
        raise TiffError("not a TIFF")
    if off + 2 > len(buf):
        raise TiffError("truncated directory")
    (n,) = struct.unpack(e + "H", buf[off:off + 2])
    if off + 2 + 12 * n > len(buf):
        raise TiffError("truncated directory")
    tags = {}
    for i in range(n):
        p = off + 2 + 12 * i
        tag, typ, count = struct.unpack(e + "HHI", buf[p:p + 8])
        if typ not in FIELD_TYPES:
            continue
        size, code = FIELD_TYPES[typ]
        total = size * count
        if total <= 4:
            data = buf[p + 8:p + 8 + total]
        else:
            (vo,) = struct.unpack(e + "I", buf[p + 8:p + 12])
            if vo + total > len(buf):
                raise TiffError(f"truncated value of tag {tag}")
            data = buf[vo:vo + total]
        if typ == 2:
            tags[tag] = data.split(b"\0", 1)[0].decode("latin-1")
        elif typ in (5, 10):
            vals = struct.unpack(e + code[0] * (2 * count), data)
            tags[tag] = [vals[k] / vals[k + 1] if vals[k + 1] else 0.0 for k in range(0, len(vals), 2)]
        else:
            tags[tag] = list(struct.unpack(e + code * count, data))
    return tags


def _lzw_decode(data: bytes) -> bytes:
    """TIFF LZW: MSB-first variable-width codes with the early code-width change."""
    out = bytearray()
    table = [bytes([i]) for i in range(256)] + [b"", b""]
    nbits, pos, prev = 9, 0, None
    padded = data + b"\0\0\0"
    total = len(data) * 8
    while pos + nbits <= total:
        byte = pos >> 3
        word = (padded[byte] << 16) | (padded[byte + 1] << 8) | padded[byte + 2]
        code = (word >> (24 - (pos & 7) - nbits)) & ((1 << nbits) - 1)
        pos += nbits
        if code == 256:
            table = table[:258]
            nbits, prev = 9, None
            continue
        if code == 257:
            break
        if prev is None:
            entry = table[code]
        elif code < len(table):
            entry = table[code]
            table.append(prev + entry[:1])
        else:
            entry = prev + prev[:1]
            table.append(entry)
        out += entry
        prev = entry
        if len(table) + 1 >= (1 << nbits) and nbits < 12:
            nbits += 1
    return bytes(out)


def _undo_predictor(arr: np.ndarray, predictor: int, spp: int, width: int, dtype: np.dtype) -> np.ndarray:
    """Undo horizontal differencing (2) or the floating-point byte-plane predictor (3)."""
    if predictor == 2:
        a = arr.reshape(-1, width, spp)
        return np.cumsum(a, axis=1, dtype=a.dtype).reshape(arr.shape)
    if predictor == 3:
        nb = dtype.itemsize
        raw = np.cumsum(arr.view(np.uint8).reshape(-1, width * spp * nb), axis=1, dtype=np.uint8)
        msb_first = np.ascontiguousarray(raw.reshape(-1, nb, width * spp).transpose(0, 2, 1))
        return msb_first.view(np.dtype(f">{dtype.kind}{nb}")).reshape(arr.shape).astype(dtype)
    return arr


def _text_tags(xml: str | None) -> dict:
    if not xml:
        return {}
    return {m.group(1): m.group(2) for m in re.finditer(r'<Item\s+name="([^"]*)"[^>]*>(.*?)</Item>', xml, re.S)}


def _epsg(keys: list | None) -> str | None:
    if not keys or len(keys) < 4:
        return None
    n = keys[3]
    found = {}
    for k in range(n):
        base = 4 + 4 * k
        if base + 3 >= len(keys):
            break
        key_id, loc, _, value = keys[base:base + 4]
        if loc == 0:
            found[key_id] = value
    code = found.get(PROJECTED_CS_KEY) or found.get(GEOGRAPHIC_CS_KEY)
    return f"EPSG:{code}" if code and code != 32767 else None


def decode(buf: bytes, with_cells: bool = True, nodata_override: float | None = None,
           window: tuple[int, int, int, int] | None = None) -> Raster:
    """Decode a GeoTIFF into a :class:`Raster`; NaN and NoData cells become NaN.

    ``with_cells=False`` reads the header only (grid, CRS, NoData, tags) and leaves
    ``bands`` empty; a file cut off in its data is an error all the same. ``nodata_override`` replaces the file's NoData value. ``window`` (first
    column, first row, columns, rows; inside the raster) limits ``bands`` to those cells.
    ``buf`` may be anything that has a length and gives bytes for slices; only the header and
    the blocks that the window touches are read.
    """
    if buf is None or len(buf) < 8:
        raise TiffError("empty or truncated file")
    if buf[:2] == b"II":
        e = "<"
    elif buf[:2] == b"MM":
        e = ">"
    else:
        raise TiffError("not a TIFF")
    t = _read_ifd(buf, e)
    try:
        cols, rows = t[IMAGE_WIDTH][0], t[IMAGE_LENGTH][0]
    except KeyError as exc:
        raise TiffError("missing image size") from exc
    spp = t.get(SAMPLES_PER_PIXEL, [1])[0]
    bits = t.get(BITS_PER_SAMPLE, [1])
    fmt = t.get(SAMPLE_FORMAT, [1])
    if len(set(bits)) != 1 or len(set(fmt)) != 1:
        raise TiffError("mixed sample types")
    cell_type = CELL_TYPES.get((fmt[0], bits[0]))
    if cell_type is None:
        raise TiffError(f"unsupported sample type {fmt[0]}/{bits[0]}")
    scale = t.get(MODEL_PIXEL_SCALE)
    tie = t.get(MODEL_TIEPOINT)
    r = Raster(cols=cols, rows=rows, bands=[], cell_type=cell_type, crs=_epsg(t.get(GEO_KEY_DIRECTORY)))
    if scale and tie and len(scale) >= 2 and len(tie) >= 6:
        r.scale_x, r.scale_y = float(scale[0]), float(scale[1])
        r.xmin = float(tie[3]) - tie[0] * r.scale_x
        r.ymax = float(tie[4]) + tie[1] * r.scale_y
    nd_text = t.get(GDAL_NODATA)
    if nodata_override is not None:
        r.nodata = cast_value(nodata_override, cell_type)
    elif nd_text is not None and nd_text.strip():
        try:
            r.nodata = cast_value(float(nd_text.strip()), cell_type)
        except ValueError:
            r.nodata = None
    r.tags = _text_tags(t.get(GDAL_METADATA))
    blocks = _data_blocks(t, cols, rows, spp, len(buf))
    if with_cells:
        r.bands = _decode_cells(buf, t, e, cols, rows, spp, cell_type, r.nodata, blocks, window or (0, 0, cols, rows))
    return r


def _data_blocks(t, cols, rows, spp, length):
    """Width, height, offsets and byte counts of the strips or tiles, all within the file."""
    if t.get(COMPRESSION, [1])[0] not in (1, 5, 8, 32946):
        raise TiffError(f"unsupported compression {t[COMPRESSION][0]}")
    tiled = TILE_OFFSETS in t
    if tiled:
        bw, bh = t[TILE_WIDTH][0], t[TILE_LENGTH][0]
        offsets, counts = t[TILE_OFFSETS], t.get(TILE_BYTE_COUNTS)
    else:
        bw, bh = cols, min(t.get(ROWS_PER_STRIP, [rows])[0], rows)
        offsets, counts = t.get(STRIP_OFFSETS), t.get(STRIP_BYTE_COUNTS)
    if not offsets or not counts or len(offsets) != len(counts):
        raise TiffError("missing data offsets")
    planes = spp if t.get(PLANAR_CONFIG, [1])[0] == 2 else 1
    needed = -(-cols // bw) * -(-rows // bh) * planes
    if len(offsets) < needed:
        raise TiffError("too few data blocks")
    if any(o + c > length for o, c in zip(offsets[:needed], counts)):
        raise TiffError("truncated data")
    return bw, bh, offsets, counts


def _decode_cells(buf, t, e, cols, rows, spp, cell_type, nodata, blocks, window):
    comp = t.get(COMPRESSION, [1])[0]
    predictor = t.get(PREDICTOR, [1])[0]
    planar = t.get(PLANAR_CONFIG, [1])[0]
    dtype = np.dtype(NUMPY_TYPES[cell_type]).newbyteorder(e)
    tiled = TILE_OFFSETS in t
    bw, bh, offsets, counts = blocks
    across = -(-cols // bw)
    per_plane = across * -(-rows // bh)
    planes = spp if planar == 2 else 1
    samples = 1 if planar == 2 else spp
    left, top, width, height = window
    touched = [
        by * across + bx
        for by in range(top // bh, -(-(top + height) // bh))
        for bx in range(left // bw, -(-(left + width) // bw))
    ]
    out = np.empty((planes, height, width, samples), dtype=dtype.newbyteorder("="))
    for p in range(planes):
        for b in touched:
            k = p * per_plane + b
            o, c = offsets[k], counts[k]
            chunk = buf[o:o + c]
            if comp in (8, 32946):
                try:
                    chunk = zlib.decompress(chunk)
                except zlib.error as exc:
                    raise TiffError("bad deflate data") from exc
            elif comp == 5:
                chunk = _lzw_decode(chunk)
            by, bx = divmod(b, across)
            h = bh if tiled else min(bh, rows - by * bh)
            need = h * bw * samples * dtype.itemsize
            if len(chunk) < need:
                raise TiffError("short data block")
            block = np.frombuffer(chunk[:need], dtype=dtype)
            block = _undo_predictor(block.copy(), predictor, samples, bw, dtype).reshape(h, bw, samples)
            y0, x0 = max(by * bh, top), max(bx * bw, left)
            y1, x1 = min(by * bh + h, top + height), min(bx * bw + bw, left + width)
            out[p, y0 - top:y1 - top, x0 - left:x1 - left, :] = block[y0 - by * bh:y1 - by * bh, x0 - bx * bw:x1 - bx * bw, :]
    bands = []
    for s in range(spp):
        plane = out[s, :, :, 0] if planar == 2 else out[0, :, :, s]
        vals = plane.reshape(-1).astype("float64")
        if nodata is not None:
            vals[vals == nodata] = np.nan
        bands.append(vals)
    return bands


def cast_value(v: float, cell_type: str) -> float:
    """A number as the given cell type would store it (float32 rounding, integer
    truncation toward zero), returned as a double."""
    if cell_type == "float32":
        return float(np.float32(v))
    if cell_type == "float64":
        return float(v)
    return float(int(v))


def encode(r: Raster, compress: bool = True) -> bytes:
    """Encode a raster as a little-endian, stripped GeoTIFF (deflate unless told not to).

    NaN cells are written as ``r.nodata``. Without one, float rasters keep NaN and integer
    ones get the largest value that no cell holds.
    """
    cell_type = r.cell_type if r.cell_type in NUMPY_TYPES else "float64"
    nodata = r.nodata
    if nodata is None and not cell_type.startswith("float") and any(np.isnan(band).any() for band in r.bands):
        limits, held = np.iinfo(NUMPY_TYPES[cell_type]), set(np.unique(np.concatenate(r.bands)))
        nodata = next((v for v in range(limits.max, limits.min - 1, -1) if v not in held), None)
        if nodata is None:  # every value is taken
            cell_type = "float64"
    dtype = np.dtype(NUMPY_TYPES[cell_type]).newbyteorder("<")
    fmt = 3 if cell_type.startswith("float") else (2 if cell_type.startswith("int") else 1)
    spp = len(r.bands)
    fill = nodata if nodata is not None else (np.nan if fmt == 3 else 0)
    planes = []
    for band in r.bands:
        a = np.asarray(band, dtype="float64").reshape(r.rows, r.cols)
        a = np.where(np.isnan(a), fill, a)
        planes.append(a.astype(dtype))
    pix = np.stack(planes, axis=-1) if planes else np.zeros((r.rows, r.cols, 1), dtype)
    rows_per_strip = max(1, min(r.rows, (1 << 16) // max(1, r.cols * spp * dtype.itemsize)))
    strips = []
    for y in range(0, r.rows, rows_per_strip):
        raw = pix[y:y + rows_per_strip].tobytes()
        strips.append(zlib.compress(raw, 6) if compress else raw)

    def header(strip_offsets: list[int]) -> bytes:
        sizes = [len(strip) for strip in strips]
        return b"II" + struct.pack("<HI", 42, 8) + directory(r, cell_type, nodata, spp, rows_per_strip, strip_offsets, sizes, 8, compress)

    start = len(header([0] * len(strips)))
    offsets = [start + sum(len(x) for x in strips[:k]) for k in range(len(strips))]
    return header(offsets) + b"".join(strips)


def directory(r: Raster, cell_type: str, nodata: float | None, bands: int, rows_per_strip: int,
              offsets: list[int], sizes: list[int], at: int, compress: bool = True) -> bytes:
    """The directory of a little-endian, stripped GeoTIFF and its values, for byte ``at`` of the file."""
    bits, is_float = np.dtype(NUMPY_TYPES[cell_type]).itemsize * 8, cell_type.startswith("float")
    fields = {
        IMAGE_WIDTH: (4, [r.cols]), IMAGE_LENGTH: (4, [r.rows]), BITS_PER_SAMPLE: (3, [bits] * bands),
        COMPRESSION: (3, [8 if compress else 1]), PHOTOMETRIC: (3, [1]), STRIP_OFFSETS: (4, offsets),
        SAMPLES_PER_PIXEL: (3, [bands]), ROWS_PER_STRIP: (4, [rows_per_strip]), STRIP_BYTE_COUNTS: (4, sizes),
        PLANAR_CONFIG: (3, [1]), SAMPLE_FORMAT: (3, [3 if is_float else 2 if cell_type.startswith("int") else 1] * bands),
    }
    if r.xmin is not None:
        fields[MODEL_PIXEL_SCALE] = (12, [r.scale_x, r.scale_y, 0.0])
        fields[MODEL_TIEPOINT] = (12, [0.0, 0.0, 0.0, r.xmin, r.ymax, 0.0])
    if r.crs:
        code = int(r.crs.split(":")[1])
        model, key = (2, GEOGRAPHIC_CS_KEY) if code == 4326 else (1, PROJECTED_CS_KEY)
        fields[GEO_KEY_DIRECTORY] = (3, [1, 1, 0, 3, 1024, 0, 1, model, 1025, 0, 1, 1, key, 0, 1, code])
    if r.tags:
        items = "".join(f'<Item name="{k}">{v}</Item>' for k, v in r.tags.items())
        fields[GDAL_METADATA] = (2, f"<GDALMetadata>{items}</GDALMetadata>")
    if nodata is not None:
        fields[GDAL_NODATA] = (2, repr(float(nodata)) if is_float else str(int(nodata)))

    entries, values = bytearray(struct.pack("<H", len(fields))), bytearray()
    values_at = at + 2 + 12 * len(fields) + 4
    for tag, (kind, held) in sorted(fields.items()):
        data = held.encode("latin-1") + b"\0" if kind == 2 else struct.pack("<" + FIELD_TYPES[kind][1] * len(held), *held)
        entries += struct.pack("<HHI", tag, kind, len(data) if kind == 2 else len(held))
        if len(data) <= 4:
            entries += data.ljust(4, b"\0")
        else:
            values += b"\0" * (len(values) % 2)
            entries += struct.pack("<I", values_at + len(values))
            values += data
    return bytes(entries + struct.pack("<I", 0) + values)
