"""Recording files must be read through Python in size-bounded Arrow batches."""

import pyarrow as pa

from tests.builders import write_files
from wayfold.sources import track_folder


def test_large_recordings_are_read_in_bounded_batches(tmp_path):
    # Use placeholder content instead of real GPX documents.
    content_by_path = {f"{index}.gpx": f"{index:02}" * 200_000 for index in range(20)}
    write_files(tmp_path, content_by_path)
    batches = list(
        track_folder._read_files(
            tmp_path.as_uri(), [pa.record_batch({"file_path": list(content_by_path)})]
        )
    )
    assert max(batch.nbytes for batch in batches) < 2 << 20
    actual = [
        (row["file_path"], row["content"].decode())
        for batch in batches
        for row in batch.to_pylist()
    ]
    assert actual == list(content_by_path.items())
