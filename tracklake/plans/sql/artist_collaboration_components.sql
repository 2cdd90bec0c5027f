-- Artists connected through credits on the same catalog record, at any position;
-- components are the transitive closure, named by their smallest artist id.
WITH RECURSIVE
credited AS (
  SELECT row_number() OVER () AS rid,
         list_filter(list_transform(artists, lambda a: a.id), lambda x: x IS NOT NULL) AS ids
  FROM catalog_tracks),
members AS (SELECT rid, unnest(ids) AS id FROM credited),
nodes AS (SELECT DISTINCT id FROM members),
edges AS (SELECT DISTINCT x.id AS src, y.id AS dst FROM members x JOIN members y USING (rid) WHERE x.id <> y.id),
reach(src, dst) AS (
  SELECT id, id FROM nodes
  UNION
  SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src)
SELECT src AS artist_id, min(dst) AS component_id, count(*) AS component_size FROM reach GROUP BY src
