SELECT note_id, status_code, status_label FROM {labelled_history}
