SELECT zip, CAST(lat AS DOUBLE) AS lat, CAST(lng AS DOUBLE) AS lng FROM zip_centroids
