"""A small table of labelled URLs to train the URL filter on.

All addresses are invented. They name kinds of sites that a training corpus
leaves out (gambling, pills, adult pages, link farms, advertising trackers) and
ordinary ones.
"""

BLOCKED = """
http://www.best-casino.example/win
https://casino-royal.example/en/slots
https://play-casino-online.example/bonus
http://win-big.example/casino/jackpot
https://free-casino-spins.example/
http://sports-bets.example/en/odds
https://bets-today.example/free
https://free-bets-now.example/en/12
http://poker-win.example/tables
https://cheap-meds.example/pills
http://buy-pills.example/en/order
https://pills-online.example/cheap
http://cheap-watches.example/replica
https://cheap-loans.example/apply
http://adult-video.example/x
https://www.adult-chat.example/en/3
http://xxx-adult.example/free
https://hot-adult-x.example/
http://spam-links.example/a/1
https://link-farm.example/en/4
http://seo-farm.example/links
https://content-farm.example/en/77
http://ads-server.example/click
https://track-ads.example/pixel
http://click-track.example/r
https://ads.track-me.example/en/5
http://free-spam.example/offers
https://win-free-money.example/now
"""

ALLOWED = """
https://www.city-library.example/opening-hours
http://museum.example/en/exhibitions
https://blog.gardening.example/en/tomatoes
https://www.university.example/research/physics
http://m.weather.example/en/today
https://news.example/en/2020/election
https://www.railway.example/timetable
http://recipes.example/fr/soupe
https://blog.travelling.example/es/sevilla
https://www.hospital.example/en/visitors
http://school.example/de/eltern
https://forum.knitting.example/en/patterns
https://docs.software.example/en/install
http://www.theatre.example/en/tickets
https://encyclopedia.example/en/whale
https://m.cinema.example/en/25
http://www.thornton.example/en/471
https://blog.stationery.example/en/777
https://www.botany.example/en/853/
http://heather.example/fr/414
https://parliament.example/en/bills
https://www.observatory.example/en/148.html
http://blog.nation.example/fr/65.html
https://therapist.example/en/685
https://choir.example/de/612?utm_source=feed
http://blog.mathematics.example/en/960
https://m.athletics.example/en/320#top
https://orchestra.example/en/334/
"""


def labelled_urls() -> list[tuple[str, int]]:
    """(url, 1 to block or 0 to allow)"""
    return [(url, 1) for url in BLOCKED.split()] + [(url, 0) for url in ALLOWED.split()]
