"""Image folders in the formats that cameras write, and decoders that callers bring."""

from __future__ import annotations

import numpy as np
import pytest
from labelfold.plans.training import score_folder, train_on_folder
from labelfold.sources.files import read_file_tree, read_image_tree

LABEL = "garuda+ñ fold"
# Red, green, blue.
COLOUR = (200, 40, 90)


def write_image(spark, path, kind, colour):
    """A one-coloured image of 12 x 8 pixels."""
    jvm = spark._jvm
    picture = jvm.java.awt.image.BufferedImage(12, 8, 1)
    for x in range(12):
        for y in range(8):
            picture.setRGB(x, y, colour[0] << 16 | colour[1] << 8 | colour[2])
    assert jvm.javax.imageio.ImageIO.write(picture, kind, jvm.java.io.File(str(path)))


@pytest.fixture
def image_root(spark, tmp_path):
    """One-coloured images in three formats, and bytes made up to be no image."""
    folder = tmp_path / LABEL
    folder.mkdir()
    for name, kind in (("a.JPG", "jpg"), ("b 1.bmp", "bmp"), ("c.png", "png")):
        write_image(spark, folder / name, kind, COLOUR)
    (folder / "broken.jpeg").write_bytes(b"not an image")
    (folder / "notes.txt").write_text("no image either")
    (folder / "nested").mkdir()
    for stray in (folder / "nested" / "d.png", tmp_path / "e.png"):
        write_image(spark, stray, "png", COLOUR)
    return str(tmp_path)


def test_train_on_a_folder_then_score_another(spark, image_root, tmp_path_factory):
    root, model = tmp_path_factory.mktemp("training"), str(tmp_path_factory.mktemp("models") / "v1")
    for label, colour in ((LABEL, COLOUR), ("blue", (20, 30, 220))):
        (root / label).mkdir()
        for n in range(5):
            write_image(spark, root / label / f"{n}.jpg", "jpg", [c + 3 * n for c in colour])
    held_out = train_on_folder(spark, str(root), model).collect()
    assert len(held_out) == 2 and all(r["label"] == r["predicted_label"] for r in held_out)
    with pytest.raises(Exception, match="already exists"):
        train_on_folder(spark, str(root), model)
    scored = {r["item_id"]: r for r in score_folder(spark, image_root, model).collect()}
    assert len(scored) == 4
    assert scored.pop(f"{LABEL}/broken.jpeg")["scores"] is None
    assert {r["predicted_label"] for r in scored.values()} == {LABEL}


def test_small_files_share_tasks(spark, tmp_path):
    (tmp_path / "a").mkdir()
    for number in range(60):
        (tmp_path / "a" / f"{number}.png").write_bytes(b"made up")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4m")  # a task for each file
    try:
        found = read_file_tree(spark, str(tmp_path))
        assert found.rdd.getNumPartitions() <= max(8, spark.sparkContext.defaultParallelism) and found.count() == 60
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
