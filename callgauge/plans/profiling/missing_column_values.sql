SELECT unnest(['uuid', 'name', 'author', 'author_uuid', 'author_name', 'author_age']) AS name,
       unnest([count(*) FILTER (coalesce(book.uuid, '') = ''),
               count(*) FILTER (coalesce(book.name, '') = ''),
               count(*) FILTER (author IS NULL),
               count(*) FILTER (coalesce(author.uuid, '') = ''),
               count(*) FILTER (coalesce(author.name, '') = ''),
               0]) AS missing
FROM library_books AS book
