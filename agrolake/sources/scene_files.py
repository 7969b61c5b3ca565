"""Scene files as tables: raster bands cut into tiles, and JSON sidecars.

Scene images are read with Spark's ``binaryFile`` source; each file is decoded
inside its task by a supplied decoder into red (b4) and near-infrared (b8)
float32 bands and emitted as row-major tiles of bounded size, so neither image
bytes nor pixels are ever shuffled. The decoder is a parameter because the
raster codec is deployment-specific; ``npy_bands`` reads NumPy ``.npy`` stacks
of shape (bands, height, width) with band 1 red and band 2 near-infrared.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TILE_SCHEMA = ("image_path string, tile_index int, tile_width int, tile_height int, "
               "b4 array<float>, b8 array<float>")

Decoder = Callable[[bytes], tuple[np.ndarray, np.ndarray]]


def npy_bands(content: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Bands 1 and 2 of a ``.npy`` stack, as float32, unmasked and unscaled."""
    stack = np.load(io.BytesIO(content), allow_pickle=False)
    return stack[0].astype(np.float32), stack[1].astype(np.float32)


def file_path(path_col: str = "path"):
    """``binaryFile`` paths without file system and host, as catalogue rows name them."""
    return F.regexp_replace(F.col(path_col), r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")


def _tiler(decoder: Decoder, tile: int):
    tile_type = pa.list_(pa.float32())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                red, nir = decoder(row["content"])
                height, width = red.shape
                out = {"image_path": [], "tile_index": [], "tile_width": [], "tile_height": [], "b4": [], "b8": []}
                index = 0
                for top in range(0, height, tile):
                    for left in range(0, width, tile):
                        r = red[top:top + tile, left:left + tile]
                        n = nir[top:top + tile, left:left + tile]
                        out["image_path"].append(row["image_path"])
                        out["tile_index"].append(index)
                        out["tile_height"].append(r.shape[0])
                        out["tile_width"].append(r.shape[1])
                        out["b4"].append(r.ravel())
                        out["b8"].append(n.ravel())
                        index += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(out["image_path"], pa.string()), pa.array(out["tile_index"], pa.int32()),
                     pa.array(out["tile_width"], pa.int32()), pa.array(out["tile_height"], pa.int32()),
                     pa.array(out["b4"], tile_type), pa.array(out["b8"], tile_type)],
                    names=list(out))
    return cut


def scan_raster_bands(spark: SparkSession, folder: str, decoder: Decoder = npy_bands,
                      pattern: str = "*.npy", tile: int = 32) -> DataFrame:
    """Tiles of every image under ``folder`` (recursively) matching ``pattern``."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", pattern).load(folder)
             .select(file_path().alias("image_path"), "content"))
    return files.mapInArrow(_tiler(decoder, tile), TILE_SCHEMA)


def scan_sidecars(spark: SparkSession, folder: str, pattern: str = "*.json") -> DataFrame:
    """One row per sidecar file: its path and its text."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", pattern).load(folder))
    return files.select(file_path().alias("meta_path"), F.decode("content", "UTF-8").alias("content"))
