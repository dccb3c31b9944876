from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from revmill.llm.tasks import TaskSchema, byte_lengths, slice_batches

TEXT_LAYOUT = TaskSchema(text=pa.string())


@settings(deadline=None)
@given(st.lists(st.lists(st.none() | st.text(max_size=12))), st.integers(1, 20))
def test_slices_respect_byte_limit_and_preserve_texts_in_order(batches, slice_bytes):
    slices = list(
        slice_batches([TEXT_LAYOUT.batch(text=texts) for texts in batches], slice_bytes)
    )

    actual_texts = [text for batch in slices for text in batch["text"].to_pylist()]
    assert actual_texts == [text for texts in batches for text in texts]
    for batch in slices:
        assert len(batch) > 0
        assert len(batch) == 1 or byte_lengths(batch["text"]).sum() <= slice_bytes
