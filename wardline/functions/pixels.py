"""Standardisation, feature extraction and augmentation for square greyscale images stored as row-major arrays.

Spark interprets array functions pixel by pixel, so these operations run in NumPy on batches of images instead.
"""

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from wardline.session import pickle_modules_by_value

# Side length in pixels that every image is resized to, for both training and scoring.
IMAGE_SIZE = 32

_GRID_SIZE = 8
_NUM_QUANTILES = 16
# Maximum images per NumPy batch. Bounds a task's working arrays regardless of Spark's batch size.
_BATCH_SIZE = 128

FEATURE_COUNT = _GRID_SIZE**2 + (_NUM_QUANTILES + 1) + (_NUM_QUANTILES // 2 + 1)

# Returns a per-row uniform random value between 0 and 1 for the named parameter.
RandomSampler = Callable[[str], Column]


def standardized(picture: Column) -> Column:
    """Scale the image to zero mean and unit standard deviation to remove exposure differences."""
    return _apply_image_udf(_standardize, "array<double>", picture)


def fixed_features(picture: Column, draw: RandomSampler | None = None) -> Column:
    """Extract features for opacity detection: regional brightness, lung asymmetry and quantiles of both.

    Each region is paired with its mirror image, so the ``FEATURE_COUNT`` features do not depend on which side is
    affected. Returns null for a null image. If ``draw`` is given, the image is first augmented as in
    ``augment_image``, within the same UDF call.
    """
    if draw is None:
        return _apply_image_udf(_extract_features, "array<double>", picture)
    return _apply_image_udf(
        lambda *args: _extract_features(_apply_affine_transform(*args)),
        "array<double>",
        picture,
        *_random_affine_params(draw)
    )


def augment_image(picture: Column, draw: RandomSampler) -> Column:
    """Randomly rotate the image by up to 10 degrees, crop it by up to 8% and translate it by up to one pixel."""
    return _apply_image_udf(
        _apply_affine_transform,
        "array<short>",
        picture.cast("array<short>"),
        *_random_affine_params(draw)
    )


def _random_affine_params(draw: RandomSampler) -> list[Column]:
    angle = F.radians(20 * draw("angle") - 10)
    zoom = 1 - 0.08 * draw("zoom")
    centre = (IMAGE_SIZE - 1) / 2
    return [
        zoom * F.cos(angle),
        zoom * F.sin(angle),
        *(centre - 0.5 + 2 * draw(axis) for axis in ("down", "across")),
    ]


def _apply_image_udf(
    func: Callable[..., np.ndarray], return_type: str, picture: Column, *params: Column
) -> Column:
    """Apply ``func`` to batches of images and their per-row ``params`` in an Arrow UDF, preserving nulls."""

    def process_batches(images: pa.Array, *param_arrays: pa.Array) -> pa.Array:
        chunks = []
        for start in range(0, max(len(images), 1), _BATCH_SIZE):
            stack = images.slice(start, _BATCH_SIZE)
            valid_mask = stack.is_valid()
            batch_params = (
                param.slice(start, _BATCH_SIZE)
                .filter(valid_mask)
                .to_numpy()
                .reshape(-1, 1, 1)
                for param in param_arrays
            )
            result = func(
                stack.flatten()
                .to_numpy()
                .reshape(valid_mask.true_count, IMAGE_SIZE, IMAGE_SIZE),
                *batch_params
            )
            offsets = np.append(
                0, valid_mask.to_numpy(zero_copy_only=False).cumsum()
            ) * np.prod(result.shape[1:])
            chunks.append(
                pa.ListArray.from_arrays(
                    offsets.astype(np.int32), result.ravel(), mask=stack.is_null()
                )
            )
        return pa.concat_arrays(chunks)

    return F.arrow_udf(process_batches, return_type)(picture, *params)


def _standardize(stack: np.ndarray) -> np.ndarray:
    centred = stack - stack.mean((1, 2), float, keepdims=True)
    return centred / (np.sqrt((centred * centred).mean((1, 2), keepdims=True)) + 1e-3)


def _extract_features(stack: np.ndarray) -> np.ndarray:
    pixels = _standardize(stack)
    cell_size = IMAGE_SIZE // _GRID_SIZE
    region_means = (
        sum(
            pixels[:, row::cell_size, column::cell_size]
            for row in range(cell_size)
            for column in range(cell_size)
        )
        / cell_size**2
    )
    left, right = (
        side[..., : _GRID_SIZE // 2].reshape(-1, _GRID_SIZE**2 // 2)
        for side in (region_means, region_means[..., ::-1])
    )
    asymmetry = _quantiles(abs(pixels - pixels[..., ::-1]), _NUM_QUANTILES // 2)
    return np.hstack(
        [left + right, abs(left - right), _quantiles(pixels, 0), asymmetry]
    )


def _quantiles(stack: np.ndarray, first_quantile: int) -> np.ndarray:
    ranks = [
        round(quantile * (IMAGE_SIZE**2 - 1) / _NUM_QUANTILES)
        for quantile in range(first_quantile, _NUM_QUANTILES + 1)
    ]
    return np.sort(stack.reshape(-1, IMAGE_SIZE**2))[:, ranks]


def _apply_affine_transform(
    stack: np.ndarray,
    cos: np.ndarray,
    sin: np.ndarray,
    down: np.ndarray,
    across: np.ndarray,
) -> np.ndarray:
    y, x = (axis - (IMAGE_SIZE - 1) / 2 for axis in np.ogrid[:IMAGE_SIZE, :IMAGE_SIZE])
    source_coords = (y * cos + x * sin + down, x * cos - y * sin + across)
    rows, columns = (
        coords.clip(0, IMAGE_SIZE - 1).astype(np.int32) for coords in source_coords
    )
    return stack.take(
        np.arange(len(stack)).reshape(-1, 1, 1) * IMAGE_SIZE**2
        + (rows * IMAGE_SIZE + columns)
    )


pickle_modules_by_value(sys.modules[__name__])
