"""Test the image helpers against Java's codecs and NumPy. The corrupted files are synthetic."""

import random
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.images import jpeg_from_blocks, png_file, png_from_scanlines
from tests.support import physical_plan
from wardline.functions.draws import uniform
from wardline.functions.pixels import (
    FEATURE_COUNT,
    augment_image,
    fixed_features,
    standardized,
)
from wardline.imaging import jpeg, pictures, png

# Java BufferedImage type constants: colour, colour with alpha, greyscale, 16-bit greyscale, 1-bit and palette.
COLOUR = 5
ALPHA = 6
GREY = 10
GREY_16 = 11
BINARY = 12
PALETTE = 13

HEIGHT, WIDTH = 67, 90
_y, _x = np.indices((HEIGHT, WIDTH))
SAMPLE_IMAGE = np.stack(
    [128 + 100 * np.sin(_x / 7 + phase) * np.cos(_y / 5) for phase in (0, 0.3, 0.6)], -1
).astype(np.uint8)
SAMPLE_IMAGE[20:30, 40:] = 220
LUMA_WEIGHTS = np.array([0.299, 0.587, 0.114])


@pytest.fixture
def whole_picture(monkeypatch):
    """Return a function that decodes a file in small strips and assembles the full image."""
    monkeypatch.setattr(png, "_STRIP_BYTES", 700)

    def decode(content):
        height, width, strips = (
            png if content.startswith(png.SIGNATURE) else jpeg
        ).decode(content)
        image = np.full((height, width), np.nan)
        for rows, columns, grey_levels in strips:
            image[np.ix_(rows, columns)] = grey_levels
        return image

    return decode


@pytest.fixture(scope="module")
def java_file(spark):
    """Provide a Java encoder for ``SAMPLE_IMAGE`` that returns the file bytes and their Java-decoded grey levels."""
    java = spark._jvm.java
    imageio = spark._jvm.javax.imageio

    def read(content):
        return imageio.ImageIO.read(java.io.ByteArrayInputStream(content))

    def to_numpy(java_array):
        return np.array(
            java.util.Arrays.toString(java_array)[1:-1].split(","), int
        ).reshape(HEIGHT, WIDTH)

    def encode(image_format, image_type, progressive=False):
        image = java.awt.image.BufferedImage(WIDTH, HEIGHT, image_type)
        bounds = (0, 0, WIDTH, HEIGHT)
        image.setRGB(
            *bounds,
            read(png_file(SAMPLE_IMAGE)).getRGB(*bounds, None, 0, WIDTH),
            0,
            WIDTH,
        )
        writer = imageio.ImageIO.getImageWritersByFormatName(image_format).next()
        output = java.io.ByteArrayOutputStream()
        options = writer.getDefaultWriteParam()
        stream = imageio.stream.MemoryCacheImageOutputStream(output)
        options.setProgressiveMode(int(progressive))
        writer.setOutput(stream)
        writer.write(None, imageio.IIOImage(image, None, None), options)
        stream.close()
        decoded = read(content := bytes(output.toByteArray()))
        if image_type in (GREY, GREY_16):
            samples = decoded.getRaster().getSamples(
                *bounds, 0, decoded.getRGB(*bounds, None, 0, WIDTH)
            )
            return content, to_numpy(samples) / (257 if image_type == GREY_16 else 1)
        return (
            content,
            (
                to_numpy(decoded.getRGB(*bounds, None, 0, WIDTH))[..., None]
                >> [16, 8, 0]
                & 255
            )
            @ LUMA_WEIGHTS,
        )

    return encode


@pytest.mark.parametrize(
    "pixels", [SAMPLE_IMAGE, SAMPLE_IMAGE[..., 0]], ids=["colour", "grey"]
)
def test_png_decoding_supports_all_filter_types(whole_picture, pixels):
    decoded = whole_picture(png_file(pixels, filters=(4, 3, 2, 1, 0)))
    assert decoded == pytest.approx(
        pixels @ LUMA_WEIGHTS if pixels.ndim == 3 else pixels, abs=0.01
    )


@pytest.mark.parametrize("interlaced", [False, True])
@pytest.mark.parametrize("image_type", [COLOUR, ALPHA, GREY, GREY_16, BINARY, PALETTE])
def test_png_decoding_matches_java(whole_picture, java_file, image_type, interlaced):
    content, expected = java_file("png", image_type, interlaced)
    assert whole_picture(content) == pytest.approx(expected, abs=0.01)


@pytest.mark.parametrize("progressive", [False, True])
@pytest.mark.parametrize("image_type", [COLOUR, GREY])
def test_jpeg_decoding_matches_java(whole_picture, java_file, image_type, progressive):
    content, expected = java_file("jpeg", image_type, progressive)
    assert np.abs(whole_picture(content) - expected).mean() < 0.5


@pytest.mark.parametrize("kind", ["png", "jpeg"])
def test_truncated_files_are_rejected_and_corrupted_files_do_not_raise(java_file, kind):
    content = java_file(kind, GREY)[0]
    rng = random.Random(1)
    assert all(
        pictures.decode(content[:end]) is None
        for end in [*range(0, len(content), 13), len(content) - 1]
    )
    for _ in range(1500):
        corrupted = bytearray(content)
        corrupted[rng.randrange(400)] = rng.randrange(256)
        pictures.decode(bytes(corrupted))


def test_decodes_very_large_image():
    side = 11_600
    content = png_from_scanlines(
        side, side, 1, (b"\0" + b"\x10" * (side // 2) + b"\xf0" * (side // 2)) * side
    )
    assert pictures.decode(content) == (side, side, (b"\x10" * 16 + b"\xf0" * 16) * 32)


def computed(spark, transform, *thumbnails):
    df = spark.createDataFrame(
        [(list(map(int, pixels)),) for pixels in thumbnails], "picture array<short>"
    )
    return np.array(
        [row[0] for row in df.select(transform(F.col("picture"))).collect()]
    )


def test_standardized_thumbnails_are_invariant_to_size_and_exposure(spark):
    small = np.random.default_rng(1).integers(0, 100, (32, 32))
    large_and_bright = np.kron(small * 2 + 9, np.ones((3, 5)))
    thumbnails = computed(
        spark,
        standardized,
        *(pictures.decode(png_file(image))[2] for image in (small, large_and_bright)),
    )
    assert thumbnails[0] == pytest.approx(thumbnails[1], abs=0.001)


def test_features_match_numpy_and_are_invariant_to_horizontal_flip(spark):
    image = np.random.default_rng(2).integers(0, 256, (32, 32))
    z_scores = (image - image.mean()) / (image.std() + 1e-3)
    block_means = z_scores.reshape(8, 4, 8, 4).mean((1, 3))
    quantiles = np.linspace(0, 1, 17)
    expected = [
        *(block_means + block_means[:, ::-1])[:, :4].ravel(),
        *abs(block_means - block_means[:, ::-1])[:, :4].ravel(),
        *np.quantile(z_scores, quantiles, method="nearest"),
        *np.quantile(
            abs(z_scores - z_scores[:, ::-1]), quantiles[8:], method="nearest"
        ),
    ]
    for features in computed(
        spark, fixed_features, image.ravel(), image[:, ::-1].ravel()
    ):
        assert features == pytest.approx(expected) and len(features) == FEATURE_COUNT


def test_augmentation_shifts_image_by_sampled_offset(spark):
    image = np.arange(1024).reshape(32, 32)
    draws = {"angle": 0.5, "zoom": 0.0, "down": 0.99, "across": 0.5}
    (augmented,) = computed(
        spark,
        lambda pixels: augment_image(pixels, lambda param: F.lit(draws[param])),
        image.ravel(),
    )
    assert np.array_equal(augmented.reshape(32, 32), image[[*range(1, 32), 31]])


@pytest.mark.parametrize("depth", [8, 12])
def test_jpeg_grey_levels_are_independent_of_bit_depth(whole_picture, depth):
    grey_levels = np.array([0, 255, 0, 128, 128, 37])
    image = whole_picture(jpeg_from_blocks(grey_levels << (depth - 8), depth))
    assert image == pytest.approx(np.tile(grey_levels.repeat(8), (8, 1)), abs=0.01)


def test_augmentation_and_feature_extraction_run_in_one_vectorised_pass(spark):
    noise = np.random.default_rng(3).integers(0, 256, (400, 1024)).tolist()
    input_rows = [
        (n, pixels if n % 7 and n > 130 else None) for n, pixels in enumerate(noise)
    ]
    df = spark.createDataFrame(input_rows, "id long, picture array<short>").coalesce(1)
    image_col = F.col("picture")
    draw = partial(uniform, "id", 1)
    features_df = df.select(fixed_features(image_col, draw))
    plan = physical_plan(features_df)
    actual = features_df.collect()
    assert plan.count("ArrowEvalPython") == 1 and "lambdafunction" not in plan
    assert [features is None for (features,) in actual] == [
        pixels is None for _, pixels in input_rows
    ]
    assert actual == df.select(fixed_features(augment_image(image_col, draw))).collect()
    assert (
        actual[300]
        == df.where("id = 300").select(fixed_features(image_col, draw)).first()
    )
