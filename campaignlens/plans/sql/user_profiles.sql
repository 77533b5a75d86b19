SELECT userid, username, amtfail, lmtfail, no_hp, strftime(tanggal_lahir, '%Y-%m-%d') AS tanggal_lahir, jenis_kelamin,
       alamat, rt, rw, kecamatan, desa, file, provinsi, kota
FROM app_user
