SELECT *,
       coalesce(author.uuid, '') AS author_uuid,
       coalesce(author.name, '') AS author_name,
       coalesce(author.age, 0) AS author_age
FROM library_books
