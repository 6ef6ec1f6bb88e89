SELECT post_no, score, sentiment FROM {{archive_posts}}
