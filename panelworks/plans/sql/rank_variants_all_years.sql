SELECT * FROM rva
