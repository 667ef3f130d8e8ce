"""Seekable Zstandard files: independent frames followed by a seek table.

Each frame decompresses on its own. A skippable frame at the end lists the compressed and full
size and the checksum of every frame, in the layout of the public seekable format, so ordinary
Zstandard tools read the files too. Files go to any folder that Arrow's file systems reach.
"""

from __future__ import annotations

import struct
import uuid
from typing import NamedTuple

import xxhash
import zstandard
from pyarrow import fs

FRAME_BYTES = 1 << 20
FILE_BYTES = 1 << 30
_SKIPPABLE, _SEEKABLE, _WITH_CHECKSUMS = 0x184D2A5E, 0x8F92EAB1, 0x80


class Frame(NamedTuple):
    offset: int
    stored: int
    size: int
    checksum: int


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class FrameWriter:
    """Writes records into files of a folder; a new file starts when one is full.

    File names are unique to the writing attempt: what a failed or repeated task leaves behind is
    never listed in the index that the successful one returns.
    """

    def __init__(self, folder: str, label: str, frame_bytes: int = FRAME_BYTES, file_bytes: int = FILE_BYTES):
        self.fs, self.folder = fs.FileSystem.from_uri(folder)
        self.fs.create_dir(self.folder, recursive=True)
        self.label, self.frame_bytes, self.file_bytes = label, frame_bytes, file_bytes
        self.pack = zstandard.ZstdCompressor(level=3)
        self.out, self.number = None, 0

    def add(self, record: bytes) -> tuple[str, int, int]:
        """Append a record; returns its file, the offset of its frame and its place inside that."""
        if self.out is None:
            self.name = f"{self.label}-{self.number:05d}-{uuid.uuid4().hex[:12]}.zst"
            self.out, self.frames, self.offset = self.fs.open_output_stream(f"{self.folder}/{self.name}", compression=None), [], 0
            self.parts, self.held, self.number = [], 0, self.number + 1
        place = self.name, self.offset, self.held
        self.parts.append(record)
        self.held += len(record)
        if self.held >= self.frame_bytes:
            self._end_frame()
            if self.offset >= self.file_bytes:
                self.close()
        return place

    def _end_frame(self) -> None:
        data = b"".join(self.parts)
        packed = self.pack.compress(data)
        self.out.write(packed)
        self.frames.append(struct.pack("<III", len(packed), len(data), _checksum(data)))
        self.offset, self.parts, self.held = self.offset + len(packed), [], 0

    def close(self) -> None:
        if self.out is None:
            return
        if self.parts:
            self._end_frame()
        table = b"".join(self.frames) + struct.pack("<IBI", len(self.frames), _WITH_CHECKSUMS, _SEEKABLE)
        self.out.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self.out.close()
        self.out = None


class FrameReader:
    """Reads single frames of one file."""

    def __init__(self, folder: str, name: str):
        files, path = fs.FileSystem.from_uri(folder)
        self.name, self.file = name, files.open_input_file(f"{path}/{name}")

    def frames(self) -> list[Frame]:
        """The frames that the seek table lists."""
        end = self.file.size()
        count, _, magic = struct.unpack("<IBI", self.file.read_at(9, end - 9))
        if magic != _SEEKABLE:
            raise ValueError(f"{self.name} has no seek table")
        table, out, offset = self.file.read_at(12 * count, end - 9 - 12 * count), [], 0
        for stored, size, checksum in struct.iter_unpack("<III", table):
            out.append(Frame(offset, stored, size, checksum))
            offset += stored
        return out

    def read(self, frame: Frame) -> bytes:
        data = zstandard.ZstdDecompressor().decompress(self.file.read_at(frame.stored, frame.offset), frame.size)
        if len(data) != frame.size or _checksum(data) != frame.checksum:
            raise ValueError(f"{self.name}: the frame at {frame.offset} is damaged")
        return data
