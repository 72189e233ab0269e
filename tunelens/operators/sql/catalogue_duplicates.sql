SELECT TrackId AS track_id, count(*) AS lines,
       count(DISTINCT struct_pack(t := Title, a := Artist, l := Length)) AS variants
FROM tracks GROUP BY TrackId HAVING count(*) > 1
