-- uses: file_records
SELECT * EXCLUDE (flagged, usable, overlong) FROM file_records WHERE usable AND NOT overlong
