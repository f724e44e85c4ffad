"""Small, easily separable two-class corpora and fault injection helpers."""

from pyspark import TaskContext
from pyspark.sql.functions import udf

from lensgraft.session import create_small_df
from lensgraft.sources.tables import SCHEMAS
from tests.support.awkward import day
from tests.support.png_files import encode, random_pixels


def make_two_class_corpus(images_per_class):
    """Return dark and light image files as a path-to-content mapping. The first file in each class is corrupt."""
    files = {
        "dark/!broken.png": b"made-up text",
        "light +1/!broken.png": encode(random_pixels(4, 4, 1))[:30],
    }
    for i in range(images_per_class):
        files[f"dark/{i:03}.png"] = encode(random_pixels(8, 8, 3, i) // 2)
        files[f"light +1/{i:03}.png"] = encode(
            random_pixels(9, 8, 1, i) // 2 + 120, filters=(4,)
        )
    return files


def create_image_files_df(spark, files):
    """Create an ``image_files`` DataFrame with modification times one day apart."""
    records = (
        {"path": path, "modified_at": day(n), "content": files[path]}
        for n, path in enumerate(files)
    )
    return create_small_df(spark, records, SCHEMAS["image_files"])


def write_corpus(root, files):
    """Write the files under ``root`` and return its path as a string."""
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)


def fail_first_attempt(df, column):
    """Return the same rows, but make every task that reads them fail on its first attempt."""

    @udf("boolean")
    def inject_failure(_):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up failure")
        return True

    return df.filter(inject_failure(column))
