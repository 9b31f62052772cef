SELECT * EXCLUDE (release_no) FROM released_concepts WHERE release_no = 1
