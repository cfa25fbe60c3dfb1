SELECT * FROM (VALUES ('bundesliga', 'Bundesliga'), ('champions_league', 'Champions League'))
    leagues (league, title)
