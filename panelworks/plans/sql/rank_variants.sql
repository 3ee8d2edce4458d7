SELECT * FROM rv
