"""Versioned outputs that are replaced in full and read by other systems, such as exports and trained models.

Each run atomically publishes an edition: a complete, numbered directory. The highest number is the
current edition, so readers never see partial output or a mix of two runs.
"""

from collections.abc import Callable

from pyspark.sql import SparkSession

from tidemart.sinks.files import Folder


def publish_edition(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> str:
    """Call `write_fn` on a staging directory, publish it as the next edition under `path`, and return its path."""
    folder = Folder(spark, path)
    latest_edition = next(folder.names("edition-*"), "edition-0")
    edition = f"edition-{int(latest_edition.removeprefix('edition-')) + 1:06d}"
    with folder.staging() as staging:
        write_fn(f"{folder.path}/{staging}/{edition}")
        folder.rename(f"{staging}/{edition}", edition)
    return f"{folder.path}/{edition}"


def current_edition(spark: SparkSession, path: str) -> str:
    """Return the directory of the latest edition published under `path`."""
    folder = Folder(spark, path)
    edition = next(folder.names("edition-*"), None)
    if edition is None:
        raise FileNotFoundError(f"Nothing has been published under {path}.")
    return f"{folder.path}/{edition}"
