SELECT count(*) AS stock, coalesce(author.uuid, '') AS author_uuid
FROM library_books
GROUP BY author_uuid
