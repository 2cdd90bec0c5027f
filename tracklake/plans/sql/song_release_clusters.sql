-- Track ids grouped into songs: linked through a shared (title, first artist) key or ISRC,
-- clusters are the transitive closure, named by their smallest id.
WITH RECURSIVE
rows AS (
  SELECT id, lower(trim(name, ' ')) AS tk, lower(trim(artists[1].name, ' ')) AS ak, external_ids.isrc AS isrc
  FROM catalog_tracks WHERE id IS NOT NULL),
nodes AS (SELECT DISTINCT id FROM rows),
edges AS (
  SELECT DISTINCT a.id AS src, b.id AS dst FROM rows a JOIN rows b
    ON a.tk = b.tk AND a.ak = b.ak AND a.id <> b.id
  UNION
  SELECT DISTINCT a.id, b.id FROM rows a JOIN rows b ON a.isrc = b.isrc AND a.id <> b.id),
reach(src, dst) AS (
  SELECT id, id FROM nodes
  UNION
  SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src)
SELECT src AS track_id, min(dst) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY src
