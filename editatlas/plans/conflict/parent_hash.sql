-- uses: ordered_revisions
SELECT wiki, page, revision, parent AS prev_sha1 FROM ordered_revisions
