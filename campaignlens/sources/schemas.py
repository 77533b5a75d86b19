"""Declared schemas of the stored tables and of the captured response bodies.

Every table is read with one of these schemas; nothing is inferred at read time.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Spark DDL of each stored table, in column order.
TABLE_DDL: dict[str, str] = {
    "app_user": (
        "userid STRING, username STRING, roleid STRING, no_hp STRING, tanggal_lahir DATE, "
        "kd_cabang STRING, jenis_kelamin STRING, alamat STRING, rt STRING, rw STRING, desa STRING, "
        "kecamatan STRING, kota STRING, provinsi STRING, file STRING, amtfail INT, lmtfail INT, "
        "crtuser STRING, crtdate TIMESTAMP_NTZ, upduser STRING, upddate TIMESTAMP_NTZ, "
        "lastlogin TIMESTAMP_NTZ"
    ),
    "inputan_link": (
        "id BIGINT, medsos STRING, tema STRING, link STRING, user_input STRING, tgl_input DATE, "
        "user_update STRING, tgl_update DATE"
    ),
    "monitoring_link": (
        "id BIGINT, medsos STRING, tema STRING, tgl_input DATE, user_input STRING, link STRING, "
        "username STRING, title STRING, view STRING, liked STRING, comment STRING, share STRING, "
        "saved STRING, engagement STRING, video_id STRING"
    ),
    "fetch_capture": (
        "url STRING, kind STRING, seq BIGINT, fetched_at TIMESTAMP_NTZ, response_url STRING, "
        "body STRING, error STRING"
    ),
    "submission_batch": (
        "seq BIGINT, actor STRING, id BIGINT, medsos STRING, tema STRING, link STRING, "
        "received_at TIMESTAMP_NTZ"
    ),
    "team": (
        "id BIGINT, userid STRING, username STRING, alamat STRING, nik STRING, no_hp STRING, "
        "jabatan STRING, kecamatan STRING, desa STRING, keterangan STRING, file STRING"
    ),
    "kegiatan": (
        "id BIGINT, kegiatan STRING, tgl_kegiatan DATE, alamat STRING, keterangan STRING, "
        "file1 STRING, file2 STRING, file3 STRING"
    ),
    "cfg_role": "roleid STRING, rolename STRING",
    "role_menu": "id BIGINT, menu_id STRING, menu_name STRING, icon STRING, redirect_to STRING",
    "sub_role_menu": (
        "id BIGINT, menu_id STRING, sub_menu_id STRING, sub_menu_name STRING, icon STRING, "
        "redirect_to STRING"
    ),
    "sub_sub_role_menu": (
        "id BIGINT, sub_menu_id STRING, sub_sub_menu_id STRING, sub_sub_menu_name STRING, "
        "icon STRING, redirect_to STRING"
    ),
    "user_role_menu": "roleid STRING, menu_id STRING",
    "kegiatan_batch": (
        "seq BIGINT, id BIGINT, kegiatan STRING, tgl_kegiatan DATE, alamat STRING, keterangan STRING, "
        "file1 STRING, file2 STRING, file3 STRING"
    ),
    "profile_batch": (
        "seq BIGINT, userid STRING, username STRING, no_hp STRING, tanggal_lahir DATE, kd_cabang STRING, "
        "jenis_kelamin STRING, alamat STRING, kecamatan STRING, desa STRING, file STRING, provinsi STRING, "
        "kota STRING, received_at TIMESTAMP_NTZ"
    ),
    "parameter": "param_value STRING, list_name STRING, nama_value STRING, join_value STRING",
}

TABLES: tuple[str, ...] = tuple(TABLE_DDL)
# The tables whose health is reported before other jobs run: all but the change batches of activities and profiles
# and the code lists.
CHECKED_TABLES: tuple[str, ...] = tuple(t for t in TABLES if t not in ("kegiatan_batch", "profile_batch", "parameter"))
# Tables whose ids are issued by the jobs here, so that the highest one has to be kept with them.
NUMBERED_TABLES = ("inputan_link", "team", "kegiatan", "role_menu", "sub_role_menu", "sub_sub_role_menu")
# Tables that reports read by month, with the date they are laid out by.
DATED_TABLES = {"inputan_link": "tgl_input", "monitoring_link": "tgl_input"}
_PARSED: dict[str, StructType] = {}


def schema_of(name: str) -> StructType:
    """The declared schema of a stored table (parsed on first use, which needs an active session)."""
    if name not in TABLE_DDL:
        raise ValueError(f"unknown table {name!r}")
    if name not in _PARSED:
        _PARSED[name] = StructType.fromDDL(TABLE_DDL[name])
    return _PARSED[name]
