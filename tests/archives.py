"""Synthetic landing roots for tests, including deliberately corrupted archives."""

import struct
import warnings
import zipfile
from pathlib import Path

from annals.datasets import GENERAL
from tests.odd_tables import zip_bytes

GENERAL_2020 = f"{GENERAL.prefix}2020_P01182024.csv"
OLDER_2020 = f"{GENERAL.prefix}2020_P06302023.csv"
HEADER = b"Record_ID,Total_Amount_of_Payment_US_Dollars\r\n"


def corrupt_checksum(archive: bytes) -> bytes:
    return archive.replace(b"flip", b"FLIP")


def set_unsupported_compression(archive: bytes) -> bytes:
    """Patch the first member's headers to declare an unsupported compression method."""
    patched = bytearray(archive)
    struct.pack_into("<H", patched, 8, 9)
    struct.pack_into("<H", patched, archive.index(b"PK\x01\x02") + 10, 9)
    return bytes(patched)


def make_sample_archives() -> dict[str, bytes]:
    """Return sample archives keyed by path relative to the landing directory."""
    with warnings.catch_warnings(action="ignore"):
        duplicate_members_zip = zip_bytes(
            [("a.txt", b"first"), ("a.txt", b"the last"), ("sub/", b"")]
        )
    current_members = [
        (GENERAL_2020, HEADER + b"1,1.10\r\n2,2.20\r\n"),
        ("README.txt", b"twenty"),
    ]
    unsafe_members = [
        ("../up.txt", b"x"),
        ("/top.txt", b"x"),
        ("sub/a..b.txt", b"fine"),
        ("n" * 300, b"x"),
    ]
    return {
        "1/archives/PGYR17_P011824.ZIP": b"",
        "1/archives/PGYR18_P011824.ZIP": zip_bytes([("cut.txt", b"x")])[:-10],
        "1/archives/PGYR19_P011824.ZIP": corrupt_checksum(
            zip_bytes([("README.txt", b"flip"), *unsafe_members])
        ),
        "1/archives/PGYR20_P011824.ZIP": zip_bytes(
            current_members, zipfile.ZIP_DEFLATED
        ),
        "1/archives/PGYR20_P063023.ZIP": zip_bytes(
            [(OLDER_2020, HEADER + b"9,9\r\n"), ("README.txt", b"older")]
        ),
        "1/archives/PGYR21_P011824.ZIP": zip_bytes([("denied.txt", b"x")]),
        "1/archives/PHPRFL_P011824.ZIP": zip_bytes(
            [("lists/p.CSV", b"Profile ID\n007\n007\n")]
        ),
        "1/archives/stray.zip": zip_bytes([("stray.txt", b"x")]),
        "2/archives/PGYR19_P011824.ZIP": duplicate_members_zip,
        "2/archives/PGYR20_P011824.ZIP": set_unsupported_compression(
            zip_bytes(current_members[:1])
        ),
        "2/archives/PGYR20_P063023.ZIP": zip_bytes([(OLDER_2020, HEADER + b"8,8\r\n")]),
    }


EXPECTED_UNPACKED_FILES = {
    f"1/main/{GENERAL_2020}": HEADER + b"1,1.10\r\n2,2.20\r\n",
    f"1/main/{OLDER_2020}": HEADER + b"9,9\r\n",
    "1/main/README.txt": b"twenty",
    "1/main/sub/a..b.txt": b"fine",
    "1/supplement/lists/p.CSV": b"Profile ID\n007\n007\n",
    "2/main/a.txt": b"the last",
    f"2/main/{OLDER_2020}": HEADER + b"8,8\r\n",
}
DENYLIST = ["PGYR21_P011824"]


def write_files(landing_dir: Path, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_bytes(content)
    return str(landing_dir)


def read_unpacked_files(landing_dir: Path) -> dict[str, bytes]:
    """Return the contents of all non-archive files under the landing directory, keyed by relative path."""
    files = (
        path
        for path in landing_dir.rglob("*")
        if path.is_file() and "archives" not in path.parts
    )
    return {str(path.relative_to(landing_dir)): path.read_bytes() for path in files}
