WITH {{deliverable}}
SELECT * FROM deliverable
