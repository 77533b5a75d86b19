SELECT userid, username, no_hp, tanggal_lahir, jenis_kelamin, alamat, provinsi, kota, kecamatan, desa, roleid, amtfail, lmtfail
FROM app_user
