SELECT * FROM kegiatan
