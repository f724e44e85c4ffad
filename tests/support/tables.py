"""Read the standard tables from a directory without Spark."""

from functools import cache, cached_property
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from tests.support import plain, png_files


class Tables:
    def __init__(self, folder):
        self.folder = str(folder)
        self.rows = cache(
            lambda name: pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        )
        self.features = cache(self._features)

    def sql(self, query):
        """Run a DuckDB query and return the result as an Arrow table."""
        with duckdb.connect() as connection:
            for path in Path(self.folder).glob("*.parquet"):
                connection.read_parquet(str(path)).create_view(path.stem)
            return connection.sql(query).to_arrow_table()

    @cached_property
    def networks(self):
        return {row["network"]: row for row in self.rows("networks")}

    @cached_property
    def models(self):
        return {row["model_name"]: row for row in self.rows("saved_models")}

    @cached_property
    def class_files(self):
        """The ``image_files`` rows that are class files, keyed by path."""
        return {
            row["path"]: row
            for row in self.rows("image_files")
            if plain.is_class_file(row["path"])
        }

    @cached_property
    def pictures(self):
        """Pixel arrays of the decodable class files, keyed by path."""
        decoded = {
            path: png_files.decode(row["content"])
            for path, row in self.class_files.items()
        }
        return {path: pixels for path, pixels in decoded.items() if pixels is not None}

    @cached_property
    def sound_images(self):
        """``(row, pixels)`` pairs for the valid rows of ``decoded_images``."""
        pairs = (
            (row, plain.image_to_pixels(row["image"]))
            for row in self.rows("decoded_images")
        )
        return [(row, pixels) for row, pixels in pairs if pixels is not None]

    @cached_property
    def uploaded_pictures(self):
        """``(row, pixels)`` pairs for the decodable class files in ``image_uploads``, excluding delete events."""
        upserts = (row for row in self.rows("image_uploads") if not row["deleted"])
        pairs = (
            (row, png_files.decode(row["content"]))
            for row in upserts
            if plain.is_class_file(row["path"])
        )
        return [(row, pixels) for row, pixels in pairs if pixels is not None]

    def vectors(self, network):
        """Return ``(label, features)`` for each image with a valid feature vector, keyed by image ID."""
        num_features = len(self.networks[network]["biases"])
        return {
            row["image_id"]: (row["label"], row["features"])
            for row in self.rows("feature_vectors")
            if row["network"] == network
            and len(row["features"] or ()) == num_features
            and all(map(plain.is_finite, row["features"]))
        }

    def examples(self, network):
        """Return the valid feature vectors with label 0 or 1."""
        return {
            image_id: entry
            for image_id, entry in self.vectors(network).items()
            if entry[0] in (0, 1)
        }

    def outcomes(self, model_name):
        """Return a saved model's prediction for each image, keyed by path."""
        model = self.models[model_name]
        return {
            path: plain.apply_model(model, vector)
            for path, vector in self.features(model["network"]).items()
        }

    def _features(self, network):
        return {
            path: plain.features(pixels, self.networks[network])
            for path, pixels in self.pictures.items()
        }
