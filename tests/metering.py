"""Measure the bytes that a reader's Spark tasks read from files."""

from types import SimpleNamespace

from genoloom import storage


def meter_reads(spark, monkeypatch, reader_module):
    """Patch ``reader_module.storage`` and return an accumulator of bytes requested by its tasks."""
    bytes_read = spark.sparkContext.accumulator(0)

    class MeteredFile:
        def __init__(self, path):
            self.file = storage.open_file(path)

        def __getattr__(self, name):
            return getattr(self.file, name)

        def __enter__(self):
            return self

        def __exit__(self, *_):
            self.file.close()

        def read_at(self, size, offset):
            bytes_read.add(size)
            return self.file.read_at(size, offset)

    functions = {
        name: value for name, value in vars(storage).items() if callable(value)
    }
    monkeypatch.setattr(
        reader_module,
        "storage",
        SimpleNamespace(**functions | {"open_file": MeteredFile}),
    )
    return bytes_read
