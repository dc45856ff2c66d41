"""Short texts of several kinds in each language that quality rules must accept.

The legal texts are public: the constitutions of the United States, Germany and
Spain and the French declaration of rights of 1789. News and instructions are made
up for the tests."""

PROSE = {
    ("en", "news"): """BRUSSELS, 14 March 2023 - The European Commission said on Tuesday that trade with Canada grew by
8.4% last year, to EUR 79.3 billion. "We expect another good year," Commissioner Anna Lindholm told reporters after
talks with Prime Minister James Walker in Ottawa. Shares of Northern Rail and Baltic Shipping rose by more than 3% in
early trading, while the London Stock Exchange closed 12 points lower. The two sides will meet again in June.""",
    ("en", "technical"): """To install the package, run the setup script and wait until it has finished. The server reads
its settings from config.yaml at startup; changes to this file take effect after a restart. If port 8080 is already in
use, set HTTP_PORT to another value. Each request is written to the log with its time, its size in bytes and the status
code. For large tables, raise the memory limit to at least 4 GB, or the job may be stopped by the system.""",
    ("en", "legal"): """Congress shall make no law respecting an establishment of religion, or prohibiting the free
exercise thereof; or abridging the freedom of speech, or of the press; or the right of the people peaceably to assemble,
and to petition the Government for a redress of grievances. The right of the people to be secure in their persons,
houses, papers, and effects, against unreasonable searches and seizures, shall not be violated.""",
    ("fr", "news"): """PARIS, 14 mars 2023 - La Commission européenne a annoncé mardi que les échanges avec le Canada ont
augmenté de 8,4 % l'an dernier, pour atteindre 79,3 milliards d'euros. « Nous attendons encore une bonne année », a
déclaré la commissaire Anna Lindholm après une rencontre avec le Premier ministre James Walker à Ottawa. À la Bourse de
Paris, le CAC 40 a perdu 12 points. Les deux parties se retrouveront en juin à Lyon, selon le ministère.""",
    ("fr", "technical"): """Pour installer le paquet, lancez le script et attendez qu'il se termine. Le serveur lit ses
réglages dans le fichier config.yaml au démarrage ; les changements prennent effet après un redémarrage. Si le port 8080
est déjà utilisé, donnez une autre valeur à HTTP_PORT. Chaque requête est notée dans le journal avec son heure, sa taille
en octets et son code. Pour les grandes tables, il faut au moins 4 Go de mémoire, sinon le système peut arrêter la tâche.""",
    ("fr", "legal"): """Les hommes naissent et demeurent libres et égaux en droits. Les distinctions sociales ne peuvent être
fondées que sur l'utilité commune. Le but de toute association politique est la conservation des droits naturels et
imprescriptibles de l'homme. Ces droits sont la liberté, la propriété, la sûreté, et la résistance à l'oppression. Le
principe de toute souveraineté réside essentiellement dans la nation.""",
    ("de", "news"): """BERLIN, 14. März 2023 - Der Handel der Europäischen Union mit Kanada ist im vergangenen Jahr um 8,4
Prozent auf 79,3 Milliarden Euro gewachsen. Das teilte die Kommission am Dienstag in Brüssel mit. „Wir erwarten ein
weiteres gutes Jahr“, sagte Kommissarin Anna Lindholm nach einem Treffen mit Premierminister James Walker in Ottawa. An
der Frankfurter Börse verlor der DAX 12 Punkte. Im Juni wollen sich beide Seiten in Hamburg wieder treffen.""",
    ("de", "technical"): """Um das Paket zu installieren, starten Sie das Skript und warten Sie, bis es fertig ist. Der Server
liest seine Einstellungen beim Start aus der Datei config.yaml; Änderungen gelten nach einem Neustart. Ist der Port 8080
schon belegt, setzen Sie HTTP_PORT auf einen anderen Wert. Jede Anfrage wird mit Uhrzeit, Größe in Bytes und Status in
das Protokoll geschrieben. Für große Tabellen sind mindestens 4 GB Speicher nötig, sonst kann das System den Lauf beenden.""",
    ("de", "legal"): """Die Würde des Menschen ist unantastbar. Sie zu achten und zu schützen ist Verpflichtung aller
staatlichen Gewalt. Das Deutsche Volk bekennt sich darum zu unverletzlichen und unveräußerlichen Menschenrechten als
Grundlage jeder menschlichen Gemeinschaft, des Friedens und der Gerechtigkeit in der Welt. Die nachfolgenden Grundrechte
binden Gesetzgebung, vollziehende Gewalt und Rechtsprechung als unmittelbar geltendes Recht.""",
    ("es", "news"): """MADRID, 14 de marzo de 2023 - El comercio de la Unión Europea con Canadá creció un 8,4 % el año pasado,
hasta los 79.300 millones de euros, según informó el martes la Comisión. «Esperamos otro buen año», dijo la comisaria Anna
Lindholm después de una reunión con el primer ministro James Walker en Ottawa. En la Bolsa de Madrid, el IBEX 35 perdió 12
puntos. Las dos partes se verán de nuevo en junio en Sevilla, según el Ministerio.""",
    ("es", "technical"): """Para instalar el paquete, ejecute el script y espere a que termine. El servidor lee sus ajustes del
fichero config.yaml al arrancar; los cambios se aplican después de un reinicio. Si el puerto 8080 ya está en uso, ponga
otro valor en HTTP_PORT. Cada petición se guarda en el registro con su hora, su tamaño en bytes y su código. Para las
tablas grandes hacen falta al menos 4 GB de memoria, o el sistema puede detener el trabajo.""",
    ("es", "legal"): """España se constituye en un Estado social y democrático de Derecho, que propugna como valores superiores de
su ordenamiento jurídico la libertad, la justicia, la igualdad y el pluralismo político. La soberanía nacional reside en el
pueblo español, del que emanan los poderes del Estado. La forma política del Estado español es la Monarquía
parlamentaria. El castellano es la lengua española oficial del Estado.""",
}
