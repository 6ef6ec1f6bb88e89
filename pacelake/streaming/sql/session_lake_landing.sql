SELECT season, gp, session, msg_offset, content FROM {{current_files}}
