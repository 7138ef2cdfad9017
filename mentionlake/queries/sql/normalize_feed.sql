$well_formed_articles AND topic = 'WireDesk'
