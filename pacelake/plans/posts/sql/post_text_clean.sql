SELECT post_no, cleaned_text FROM {{archive_posts}}
