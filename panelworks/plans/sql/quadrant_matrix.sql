SELECT * FROM qm
