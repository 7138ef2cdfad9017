WITH RECURSIVE parents AS (
    SELECT child.id, first(parent.id ORDER BY parent.created_at DESC, parent.id) AS parent_id
    FROM (SELECT id, created_at, unnest($content_pieces) AS link FROM social_mentions) child
    JOIN social_mentions parent ON parent.url = link AND parent.created_at < child.created_at
    WHERE starts_with(link, 'https://')
    GROUP BY ALL
),
tree(id, parent_id, root_id, depth) AS (
    SELECT DISTINCT parent_id, NULL::BIGINT, parent_id, 0
    FROM parents
    WHERE parent_id NOT IN (SELECT id FROM parents)
    UNION ALL
    SELECT parents.id, parents.parent_id, root_id, depth + 1
    FROM tree JOIN parents ON parents.parent_id = tree.id
)
SELECT *, count(*) OVER (PARTITION BY root_id) AS cascade_size FROM tree
