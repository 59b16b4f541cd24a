SELECT unnest(['uuid', 'name', 'author', 'author_uuid', 'author_name', 'author_age']) AS name,
       unnest([count(DISTINCT book.uuid),
               count(DISTINCT book.name),
               count(DISTINCT author),
               count(DISTINCT coalesce(author.uuid, '')),
               count(DISTINCT coalesce(author.name, '')),
               count(DISTINCT coalesce(author.age, 0))]) AS "distinct"
FROM library_books AS book
