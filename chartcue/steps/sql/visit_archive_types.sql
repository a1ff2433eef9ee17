SELECT visit_id, archive_type, if(archive_type = 99, 0, archive_type) AS note_archive_type
FROM visits
