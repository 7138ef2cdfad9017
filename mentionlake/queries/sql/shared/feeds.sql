-- Where each feed keeps its items and fields. `$.-` stands for a field that it does not have.
feeds(
    topic, channel, items_at, id_at, url_at, title_at, content_at, author_at, time_at,
    container_at, other_container_at
) AS (
    VALUES
        ('NYTimes', 'news', '$.response.docs', '$._id', '$.web_url', '$.headline.main',
            '$.lead_paragraph', '$.byline.original', '$.pub_date', '$.headline', '$.byline'),
        ('TheGuardian', 'news', '$.response.results', '$.id', '$.webUrl', '$.webTitle',
            '$.fields.bodyText', '$.fields.byline', '$.webPublicationDate', '$.fields', '$.-'),
        ('WireDesk', 'news', '$.feed.entries', '$.guid', '$.link', '$.title',
            '$.summary', '$.creator.name', '$.issued_ms', '$.creator', '$.-'),
        ('Reddit', 'social', '$.data.children', '$.data.id', '$.data.permalink', '$.data.title',
            '$.data.selftext', '$.data.author', '$.data.created_utc', '$.data', '$.-')
)
