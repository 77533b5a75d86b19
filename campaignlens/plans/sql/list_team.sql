SELECT * FROM team
