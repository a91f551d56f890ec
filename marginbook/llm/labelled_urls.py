"""A small labelled table of addresses to learn from, invented under reserved host names."""

# Gambling, adult content, drug spam, tracking, link farms and pirated software.
BLOCKED = """
http://casino-royal.example.com/slots/bonus
https://www.mega-casino.example.net/en/spin
https://online-casino-games.example.org/win
http://win-big-jackpot.example.com/play
https://poker-win.example.net/table/12
https://m.free-poker.example.org/join
http://sports-bets.example.com/odds/today
https://best-bets-free.example.net/tips
https://free-slots.example.org/bonus.html
http://lucky-lotto-win.example.com/draw
http://adult-cams.example.net/live
https://www.adult-videos.example.org/top
https://xxx-movies.example.com/watch/991
https://x-rated-adult.example.net/gallery
http://hot-sex-chat.example.org/room
https://escort-girls.example.com/city
http://cheap-pills-online.example.net/order
https://discount-pharma-pills.example.org/buy
https://cheap-meds.example.com/no-prescription
http://buy-pills.example.net/cheap
https://diet-pills-cheap.example.org/offer
https://replica-watches-cheap.example.com/sale
http://ads-server.example.net/click?id=8
https://track-ads.example.org/pixel.gif
https://banner-ads.example.com/serve/728x90
https://click-tracker.example.net/r/8812
http://adtrack.example.org/beacon
https://popup-ads-network.example.com/show
http://link-farm.example.net/page/3318
https://spam-links.example.org/directory/77
https://seo-spam-site.example.com/keywords
https://comment-spam.example.org/post
http://content-farm.example.org/articles/12
https://spam-mail-lists.example.com/buy
http://farm-backlinks.example.net/buy-links
https://free-money-fast.example.org/now
https://payday-loans-cheap.example.com/apply
http://cracked-software.example.net/keygen
https://warez-downloads.example.org/serial
http://free-cracks.example.com/torrent
https://malware-update.example.net/setup.exe
"""

# News, science, schools, trades, leisure, shops and personal pages.
ALLOWED = """
https://news.example.com/en/2024/economy
https://www.dailynation.example.net/politics/8812
http://blog.smithfamily.example.org/garden/roses.html
https://m.theguide.example.com/en/walks?page=2
https://weather-station.example.net/forecast/north
http://www.university.example.org/physics/lectures
https://library.example.com/catalogue/history
https://docs.example.net/manual/install.html
https://www.theatre-season.example.org/fr/programme
http://museum.example.com/exhibitions/stone-age
https://recipes.example.net/soup/lentil
https://www.thehouse.example.org/de/garten/1290
http://cycling-club.example.com/routes/hills
https://forum.motorists.example.net/thread/4410
https://m.travelnotes.example.org/es/madrid
https://www.parliament.example.com/sessions/41
http://health-service.example.net/advice/asthma
https://pharmacist-training.example.org/courses
https://open-data.example.com/tables/census
https://blog.tensorworks.example.net/posts/matrix
http://www.oceanresearch.example.org/tides/atlantic
https://shop.woodtools.example.com/chisels
https://www.example.net/
http://www.example.org/en/about
https://en.example.com/contact
https://bakery.example.net/bread/rye
https://www.orchestra.example.org/concerts/spring
http://birdwatch.example.com/sightings/heron
https://chess-club.example.net/lessons/openings
https://m.thenews.example.org/en/7712
https://www.station-north.example.com/timetable
http://blog.intheattic.example.net/fr/livres/8820.html
https://wiki.example.org/wiki/Suffix
https://letters.example.com/de/archiv/1903
https://www.farmhouse-museum.example.net/visit
http://farming.example.org/soil/clay
https://betterhomes.example.com/paint/blue
https://windmill-trust.example.net/history
https://www.adultlearning.example.org/evening
http://maths.example.com/theorems/pythagoras
https://trains.example.net/en/tickets?page=1
https://www.footballresults.example.org/league/2
https://poetry.example.com/sonnets/18
http://www.riverwatch.example.net/levels/today
https://childcare.example.org/forms
https://www.hospital.example.com/wards/east
https://m.handbook.example.net/es/motores/3391
http://photo.example.org/albums/mountains
https://code.example.com/projects/parser
https://blog.thinkers.example.net/en/ethics/4481
https://astronomy.example.org/planets/saturn
http://www.thatsong.example.com/lyrics/4128
https://crafts.example.net/knitting/scarf
https://law.example.org/contracts
https://www.translators.example.com/de/preise
https://opentrails.example.net/maps/ridge
"""
