"""Read and write a directory of training shards: files of fixed-length token sequences, described by a manifest."""

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow.fs

MANIFEST = "manifest.json"


@dataclass(frozen=True)
class ShardLayout:
    """On-disk layout: slot ``s`` is in shard ``s // shard_sequences``, at byte ``(s % shard_sequences) * stride``."""

    tokens: int
    sequence_tokens: int
    shard_sequences: int
    token_type: str
    padding: int
    seed: int

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_tokens)

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        return self.sequence_tokens * np.dtype(self.token_type).itemsize


def write_shard(folder_uri: str, shard_id: int, sequences: np.ndarray) -> None:
    """Write a shard atomically, so failed or duplicate task attempts are safe."""
    filesystem, folder = pyarrow.fs.FileSystem.from_uri(folder_uri)
    filesystem.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as file:
        file.write(sequences.tobytes())
    filesystem.move(temp_path, _shard_path(folder, shard_id))


def read_sequences(folder_uri: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield the sequences in training order. Resuming at ``first_slot`` takes a single seek."""
    filesystem, folder = pyarrow.fs.FileSystem.from_uri(folder_uri)
    with filesystem.open_input_stream(f"{folder}/{MANIFEST}") as file:
        layout = ShardLayout(**json.loads(file.read()))
    first_shard, sequence_offset = divmod(
        min(first_slot, layout.sequences), layout.shard_sequences
    )
    for shard_id in range(first_shard, layout.shards):
        with filesystem.open_input_file(_shard_path(folder, shard_id)) as file:
            file.seek(sequence_offset * layout.stride if shard_id == first_shard else 0)
            while sequence := file.read(layout.stride):
                yield np.frombuffer(sequence, layout.token_type)


def _shard_path(folder: str, shard_id: int) -> str:
    return f"{folder}/shard-{shard_id:08d}.bin"
