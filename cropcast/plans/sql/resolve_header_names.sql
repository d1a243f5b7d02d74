SELECT file_id, pos, header, canonical FROM {{_header_names}}
