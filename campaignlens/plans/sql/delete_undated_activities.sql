SELECT id, kegiatan, tgl_kegiatan FROM kegiatan WHERE tgl_kegiatan IS NOT NULL
